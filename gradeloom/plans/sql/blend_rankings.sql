-- uses: finite_scores, target_boundaries
WITH summed AS (
    SELECT id, count(*) OVER () AS n,
        (rank() OVER by_a + count(*) OVER by_a + rank() OVER by_b + count(*) OVER by_b) / 2 AS ranks
    FROM finite_scores a JOIN finite_scores b USING (id, half)
    WHERE half = 'test' AND a.model = 'bank_stack' AND b.model = 'early_stack'
    WINDOW by_a AS (ORDER BY a.score), by_b AS (ORDER BY b.score)
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 / n AS r
    FROM summed WINDOW ascending AS (ORDER BY ranks)
)
SELECT id, ranks / (2 * n) AS blended,
    1 + (b1 <= r)::INT + (b2 <= r)::INT + (b3 <= r)::INT + (b4 <= r)::INT AS label
FROM ranked, target_boundaries
WHERE target = 'winning'
