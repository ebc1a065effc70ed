-- uses: title_terms
WITH counts AS (
    SELECT * FROM title_terms WHERE block = 'word' AND n <= 2
), kept AS (
    SELECT term, ln((1 + (SELECT count(*) FROM papers)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term HAVING count(*) >= 2 ORDER BY sum(tf) DESC, term LIMIT 50000
)
SELECT id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY id)) AS weight
FROM (SELECT id, term, (1 + ln(tf)) * idf AS raw FROM counts JOIN kept USING (term))
