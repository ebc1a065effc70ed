-- uses: strategy_labels
WITH pairs AS (
    SELECT [strategy, unnest(if(is_tv, ['all', 'tv'], ['all']))] AS bucket, label,
        if(is_frontmatter, 1, predicted) AS predicted
    FROM strategy_labels JOIN flagged_papers USING (id)
    WHERE half = 'oof' AND strategy NOT LIKE 'blend%'
)
SELECT bucket[1] AS strategy, bucket[2] AS slice, n_papers, kappa FROM (${pair_kappas})
