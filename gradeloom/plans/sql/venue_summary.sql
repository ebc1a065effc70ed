-- uses: flagged_papers
SELECT
    coalesce(venue, 'unknown') AS venue,
    count(*) FILTER (is_graded) AS n_train,
    avg(label) FILTER (is_graded) AS mean_label,
    count(*) FILTER (is_test) AS n_test
FROM flagged_papers
WHERE is_graded OR is_test
GROUP BY 1
