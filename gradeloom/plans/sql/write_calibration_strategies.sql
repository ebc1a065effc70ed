-- uses: strategy_labels
SELECT strategy, id, pos, if(is_frontmatter, 1, predicted) AS label
FROM (
    SELECT id, pos, unnest([
        'opt_all', 'opt_tv', 'train_q', 'tv_q', 'winning_q', 'blend_0.3', 'blend_0.5', 'blend_0.7'
    ]) AS strategy
    FROM output_template
)
LEFT JOIN (SELECT * FROM strategy_labels WHERE half = 'test') USING (strategy, id)
LEFT JOIN flagged_papers USING (id)
