-- uses: flagged_papers
SELECT
    rule_name,
    count(*) FILTER (flag AND is_graded) AS n_train,
    count(*) FILTER (flag AND is_graded AND label = 1) AS n_label_1,
    n_label_1 / nullif(n_train, 0) AS rule_precision,
    count(*) FILTER (flag AND is_test) AS n_test
FROM (
    SELECT *, unnest(['is_frontmatter', 'rule_flag']) AS rule_name,
        unnest([is_frontmatter, rule_flag = 1]) AS flag
    FROM flagged_papers
)
GROUP BY rule_name
