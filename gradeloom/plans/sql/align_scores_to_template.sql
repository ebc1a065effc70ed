WITH scored AS (SELECT DISTINCT * FROM model_scores WHERE half = 'test')
SELECT model, id, pos, score, half IS NULL AS is_missing
FROM (SELECT model, id, pos FROM output_template, (SELECT DISTINCT model FROM scored))
LEFT JOIN scored USING (model, id)
