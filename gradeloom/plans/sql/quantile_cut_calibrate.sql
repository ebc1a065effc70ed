-- uses: finite_scores
WITH points AS (
    SELECT model, list(score ORDER BY score) AS s, unnest([409, 583, 742, 836]) / 999 AS q
    FROM finite_scores WHERE half = 'test' GROUP BY model
), cuts AS (
    SELECT model, (len(s) - 1) * q AS p, s[floor(p)::INT + 1] AS low,
        low + (s[ceil(p)::INT + 1] - low) * (p - floor(p)) AS cut
    FROM points
)
SELECT model, id, (1 + count(*) FILTER (cut <= score))::INT AS label
FROM finite_scores JOIN cuts USING (model)
WHERE half = 'test'
GROUP BY model, id
