-- uses: finite_scores
WITH chosen AS (
    SELECT model,
        CASE WHEN model ^@ 'ft_' THEN 1 WHEN model ^@ 'ft2_' THEN 2 WHEN model
            = 'early_stack' THEN 3 END
            AS family
    FROM model_scores
    WHERE family IS NOT NULL AND model NOT IN ('ft2_alder_venue_titabs', 'ft2_dune_venue_title')
    GROUP BY model
    HAVING bool_or(half = 'oof') AND bool_or(half = 'test')
)
SELECT id, split, list(coalesce(score, 0) ORDER BY family, model) AS scores
FROM (SELECT id, split, model, family FROM papers, chosen) LEFT JOIN finite_scores USING (id, model)
GROUP BY id, split
