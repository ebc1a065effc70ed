-- uses: held_out_attempts
WITH pairs AS (
    SELECT [model, unnest(if(is_tv, ['all', 'tv'], ['all'])), replicate::VARCHAR] AS bucket,
        label, predicted
    FROM held_out_attempts
)
SELECT
    bucket[1] AS model, bucket[2] AS slice, count(*)::INT AS n_replicates, avg(kappa) AS mean_kappa,
    stddev_pop(kappa) AS std_kappa, min(kappa) AS min_kappa, max(kappa) AS max_kappa
FROM (${pair_kappas})
WHERE kappa IS NOT NULL
GROUP BY ALL
