-- uses: fold_terms
SELECT id, block, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id, block)) AS weight
FROM (
    SELECT id, block, term, (1 + ln(tf)) * idf AS raw
    FROM flagged_papers JOIN title_terms USING (id) JOIN fold_terms USING (fold, block, term)
    WHERE is_fittable AND place <= 60000
)
