SELECT
    submission,
    count(*) AS n_rows,
    any_value(n_template) - count(DISTINCT t.id) AS missing_ids,
    count(*) FILTER (t.id IS NULL) AS unknown_ids,
    count(s.id) - count(DISTINCT s.id) AS repeated_ids,
    count(*) FILTER (t.pos IS DISTINCT FROM s.pos) AS misplaced,
    count(*) FILTER (s.label IS NULL OR s.label NOT BETWEEN 1 AND 5) AS bad_labels,
    missing_ids + unknown_ids + repeated_ids + misplaced + bad_labels = 0 AS is_valid
FROM submissions s LEFT JOIN output_template t ON s.id = t.id,
    (SELECT count(*) AS n_template FROM output_template)
GROUP BY submission
