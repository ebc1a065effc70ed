-- uses: flagged_papers, target_boundaries
-- The final run's scores under each strategy, before the front-matter override.
WITH ranked AS (
    SELECT id, half, score,
        (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER (PARTITION BY half)
            AS r
    FROM saved_runs
    WHERE run = 'final' AND isfinite(score)
        AND (half = 'test' OR id IN (SELECT id FROM flagged_papers WHERE is_graded))
    WINDOW ascending AS (PARTITION BY half ORDER BY score)
)
SELECT
    CASE WHEN target LIKE 'blend%' THEN target ELSE target || '_q' END AS strategy, id, half,
    1 + (b1 <= r)::INT + (b2 <= r)::INT + (b3 <= r)::INT + (b4 <= r)::INT AS predicted
FROM ranked, target_boundaries
UNION ALL
SELECT strategy, id, half, 1 + len([cut FOR cut IN cuts IF cut::DOUBLE < score])::INT
FROM ranked, (
    VALUES ('opt_all', [1.848108, 2.487640, 3.280659, 3.732595]),
           ('opt_tv', [1.788418, 2.487640, 2.948361, 3.732595])
) AS fixed (strategy, cuts)
