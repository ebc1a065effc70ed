-- uses: flagged_papers
SELECT
    split,
    count(*) AS n_papers,
    list_sort(list_distinct(list(venue))) AS venues,
    count(*) FILTER (is_tv) AS n_tv,
    count(*) FILTER (is_frontmatter) AS n_frontmatter,
    min(label) AS min_label,
    max(label) AS max_label
FROM flagged_papers
GROUP BY split
