-- uses: finite_scores
WITH points AS (
    SELECT model, list(score ORDER BY score) AS s,
        unnest([0, 30, 35, 36, 38, 50, 55, 57, 60, 70, 73, 74, 75, 76, 85, 88, 89, 90, 100]) AS pct
    FROM finite_scores WHERE half = 'oof' GROUP BY model
)
SELECT model, pct, low + (high - low) * (p - floor(p)) AS score
FROM (
    SELECT *, (len(s) - 1) * pct / 100 AS p, s[floor(p)::INT + 1] AS low,
        s[ceil(p)::INT + 1] AS high
    FROM points
)
