-- uses: average_fold_scores
SELECT *,
    1 + (score > 1.848108)::INT + (score > 2.487640)::INT + (score > 3.280659)::INT
        + (score > 3.732595)::INT AS label
FROM average_fold_scores
