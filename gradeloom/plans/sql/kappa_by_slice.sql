-- uses: labelled_scores
WITH sliced AS (
    SELECT label, rounded AS predicted, unnest([
        [model, 'all', ''], [model, 'tv', if(is_tv, '', NULL)],
        [model, 'fold', fold::VARCHAR], [model, 'venue', venue]
    ]) AS bucket
    FROM labelled_scores
), pairs AS (
    SELECT * FROM sliced WHERE bucket[3] IS NOT NULL
)
SELECT bucket[1] AS model, bucket[2] AS slice, bucket[3] AS slice_value, n_papers, kappa
FROM (${pair_kappas})
