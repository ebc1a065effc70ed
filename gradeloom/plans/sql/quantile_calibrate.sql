-- uses: percentile_ranks, target_boundaries
SELECT model, id,
    1 + (b1 <= pct_rank)::INT + (b2 <= pct_rank)::INT
        + (b3 <= pct_rank)::INT + (b4 <= pct_rank)::INT AS label
FROM percentile_ranks, target_boundaries
WHERE half = 'test' AND target = 'train'
