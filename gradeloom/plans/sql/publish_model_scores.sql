-- uses: flagged_papers, average_fold_scores
WITH finished AS (
    SELECT model FROM fold_scores GROUP BY model
    HAVING count(DISTINCT (replicate, fold)) FILTER (fold BETWEEN 0 AND 4)
        = 5 * count(DISTINCT replicate)
)
SELECT DISTINCT model, id, half, score FROM model_scores ANTI JOIN finished USING (model)
UNION ALL
SELECT model, id, paper_half, score
FROM average_fold_scores JOIN finished USING (model) JOIN flagged_papers USING (id)
