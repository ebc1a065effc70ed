-- uses: flagged_papers
SELECT kind, shared_value, count(*) FILTER (NOT is_test) AS n_train,
    count(*) FILTER (is_test) AS n_test
FROM (
    SELECT is_test, unnest(['title', 'doi']) AS kind, unnest([clean_title, doi]) AS shared_value
    FROM flagged_papers
)
WHERE shared_value <> ''
GROUP BY kind, shared_value
HAVING n_train > 0 AND n_test > 0
