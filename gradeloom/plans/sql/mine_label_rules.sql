-- uses: title_terms
WITH patterns AS (
    SELECT id, 'phrase' AS kind, term AS pattern FROM title_terms WHERE block = 'word'
    UNION
    SELECT id, 'author', trim(unnest(string_split(authors, ',')), ' ') FROM papers
    UNION
    SELECT id, 'doi_prefix', split_part(doi, '/', 1) FROM papers WHERE doi LIKE '10.%/%'
), held AS (
    SELECT * FROM patterns JOIN flagged_papers USING (id) WHERE pattern <> ''
), commonest AS (
    SELECT kind, pattern, label, count(*) AS n_label,
        (sum(count(*)) OVER (PARTITION BY kind, pattern))::BIGINT AS n_train
    FROM held WHERE is_graded GROUP BY kind, pattern, label
    QUALIFY row_number() OVER (PARTITION BY kind, pattern ORDER BY n_label DESC, label) = 1
), tested AS (
    SELECT kind, pattern, count(*) FILTER (is_test) AS n_test,
        count(*) FILTER (is_test AND NOT is_frontmatter) AS n_new
    FROM held GROUP BY kind, pattern
)
SELECT kind, pattern, n_train, label, n_label / n_train AS rule_precision,
    n_label = n_train AS is_rule, n_test, n_new
FROM commonest JOIN tested USING (kind, pattern) WHERE n_train >= 10
