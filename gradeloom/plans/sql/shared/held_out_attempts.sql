-- uses: flagged_papers, counting_attempts
SELECT
    model, replicate, fold, label,
    least(5, greatest(1, round_even(score, 0)))::INT AS predicted,
    counting_attempts.venue IN (SELECT venue FROM papers WHERE split <> 'train') AS is_tv
FROM counting_attempts JOIN flagged_papers USING (id, fold)
WHERE is_graded
