SELECT
    split, column_name, count(*) AS n_papers, count(*) FILTER (is_missing) AS n_missing,
    100 * n_missing / n_papers AS missing_percent
FROM (
    UNPIVOT (SELECT split, COLUMNS(* EXCLUDE split) IS NULL FROM papers)
    ON COLUMNS(* EXCLUDE split) INTO NAME column_name VALUE is_missing
)
GROUP BY split, column_name
