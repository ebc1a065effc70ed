WITH counting AS (
    SELECT submission, id, label FROM submissions
    QUALIFY row_number() OVER (PARTITION BY submission, id ORDER BY pos DESC) = 1
), wanted AS (
    SELECT submission, id, pos FROM output_template, (SELECT DISTINCT submission FROM submissions)
)
SELECT submission, id, label,
    CASE WHEN bool_and(coalesce(label BETWEEN 1 AND 5, false)) OVER (PARTITION BY submission)
        THEN 1 + row_number() OVER (PARTITION BY submission ORDER BY pos)
    END AS line_no
FROM wanted LEFT JOIN counting USING (submission, id)
