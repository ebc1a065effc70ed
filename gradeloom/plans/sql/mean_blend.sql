-- uses: finite_scores
SELECT id, half, count(*)::INT AS n_models, avg(score) AS mean_all,
    avg(score) FILTER (model ^@ 'ft2_') AS mean_strong
FROM finite_scores
WHERE model IN (
    'ft_alder', 'ft_alder_s2', 'ft_birch', 'ft_birch_s2',
    'ft2_alder_venue_title', 'ft2_birch_venue_title', 'ft2_cedar_venue_title', 'early_stack'
)
GROUP BY id, half
