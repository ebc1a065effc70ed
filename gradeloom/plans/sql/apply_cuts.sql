SELECT
    model, id,
    if(is_number, 1 + len([c FOR c IN [1.5, 2.5, 3.5, 4.5] IF c < score]), 1)::INT AS label_strict,
    if(is_number, 1 + len([c FOR c IN [1.5, 2.5, 3.5, 4.5] IF c <= score]), 5)::INT
        AS label_inclusive,
    if(is_number, round_even(least(5, greatest(1, score)), 0), NULL)::INT AS label_rounded
FROM (SELECT DISTINCT model, id, score, NOT isnan(score) AS is_number FROM model_scores)
