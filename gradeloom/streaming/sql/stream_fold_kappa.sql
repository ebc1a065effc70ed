-- uses: held_out_attempts
WITH pairs AS (
    SELECT struct_pack(model, replicate, fold) AS bucket, label, predicted FROM held_out_attempts
)
SELECT bucket.model, bucket.replicate, bucket.fold, n_papers, kappa FROM (${pair_kappas})
