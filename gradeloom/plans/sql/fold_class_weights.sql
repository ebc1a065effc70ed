-- uses: flagged_papers
SELECT
    held_out::INT AS held_out, label, count(*) AS n_papers,
    sum(count(*)) OVER fit / (count(*) OVER fit * count(*)) AS weight
FROM flagged_papers JOIN range(5) AS folds (held_out) ON fold <> held_out
WHERE is_fittable
GROUP BY held_out, label
WINDOW fit AS (PARTITION BY held_out)
