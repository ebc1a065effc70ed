-- uses: title_terms
SELECT id, term, tf::INT AS term_count
FROM title_terms JOIN flagged_papers USING (id)
WHERE is_graded AND block = 'word' AND n = 1 AND term NOT IN (SELECT word FROM stop_words)
QUALIFY count(*) OVER (PARTITION BY term)
    BETWEEN 2 AND (SELECT 0.95 * count(*) FROM flagged_papers WHERE is_graded)
