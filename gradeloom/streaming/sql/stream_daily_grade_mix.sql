WITH grades AS (
    SELECT DISTINCT
        log_id, make_timestamp(epoch_us(scored_at))::DATE AS day, model,
        coalesce(venue, 'unknown') AS venue,
        CASE WHEN isfinite(score) THEN round_even(least(5, greatest(1, score)), 0) END AS grade
    FROM fold_scores
)
SELECT
    day, model, venue,
    count(*) - count(grade) AS n_invalid,
    count(*) FILTER (grade = 1) AS label_1,
    count(*) FILTER (grade = 2) AS label_2,
    count(*) FILTER (grade = 3) AS label_3,
    count(*) FILTER (grade = 4) AS label_4,
    count(*) FILTER (grade = 5) AS label_5,
    avg(grade) AS mean_label
FROM grades
GROUP BY day, model, venue
