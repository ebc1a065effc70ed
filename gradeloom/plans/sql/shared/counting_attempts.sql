SELECT * FROM (
    SELECT * FROM fold_scores
    QUALIFY row_number() OVER (PARTITION BY model, replicate, fold, id ORDER BY log_id DESC) = 1
)
WHERE isfinite(score)
