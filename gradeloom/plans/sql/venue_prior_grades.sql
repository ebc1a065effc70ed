-- uses: target_encode_smoothed
WITH scored AS (
    SELECT id, is_frontmatter, round(te_venue_year, 9) AS score
    FROM target_encode_smoothed JOIN flagged_papers USING (id)
    WHERE is_test
), ranked AS (
    SELECT *, (rank() OVER ascending + count(*) OVER ascending) / 2 / count(*) OVER () AS r
    FROM scored WINDOW ascending AS (ORDER BY score)
), boundaries AS (
    SELECT
        count(*) FILTER (label = 1) / nullif(count(*), 0) AS b1,
        b1 + count(*) FILTER (label = 2) / count(*) AS b2,
        b2 + count(*) FILTER (label = 3) / count(*) AS b3,
        b3 + count(*) FILTER (label = 4) / count(*) AS b4
    FROM flagged_papers WHERE is_fittable AND is_tv
)
SELECT id, score,
    if(is_frontmatter, 1, 1 + (b1 <= r)::INT + (b2 <= r)::INT + (b3 <= r)::INT + (b4 <= r)::INT)
        AS label
FROM ranked, boundaries
