-- uses: flagged_papers, finite_scores
SELECT
    model, label, is_tv, fold, venue,
    least(5, greatest(1, round_even(score, 0)))::INT AS rounded,
    1 + (score > 1.848108)::INT + (score > 2.487640)::INT + (score > 3.280659)::INT
        + (score > 3.732595)::INT AS tuned
FROM finite_scores JOIN flagged_papers USING (id)
WHERE half = 'oof' AND is_graded
