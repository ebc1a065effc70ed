WITH split_up AS (
    SELECT *, [
        CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
    ] AS fields
    FROM paper_lines
), marked AS (
    SELECT *, [
        CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'null', 'NULL', 'None', 'nan', 'NaN') THEN f END
        FOR f IN fields
    ] AS f
    FROM split_up
)
SELECT
    line_id, split,
    CASE WHEN regexp_full_match(f[1], '[0-9]+') THEN try_cast(f[1] AS BIGINT) END AS id,
    f[2] AS title, f[3] AS venue, f[4] AS year_text, f[5] AS authors, f[6] AS doi,
    try_cast(trunc(try_cast(trim(f[4]) AS DOUBLE)) AS INT) AS year,
    CASE WHEN regexp_full_match(f[7], '[1-5]') THEN f[7]::INT END AS label,
    CASE
        WHEN line IS NULL OR line = '' OR line LIKE 'id,%' THEN 'skipped'
        WHEN regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n]*),)+')
            AND len(f) = if(split = 'train', 7, 6)
            AND id IS NOT NULL AND (split <> 'train' OR label IS NOT NULL) THEN 'accepted'
        ELSE 'rejected'
    END AS status
FROM marked
