-- uses: finite_scores
SELECT model, id, half,
    (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER (PARTITION BY model, half)
        AS pct_rank
FROM finite_scores
WINDOW ascending AS (PARTITION BY model, half ORDER BY score)
