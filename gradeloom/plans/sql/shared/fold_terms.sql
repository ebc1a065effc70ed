-- uses: title_terms
-- Each fold's vocabularies before they are capped.
WITH fitted AS (
    SELECT held_out::INT AS fold, id, count(*) OVER (PARTITION BY held_out) AS n_fitted
    FROM flagged_papers, range(5) AS folds (held_out)
    WHERE is_fittable AND flagged_papers.fold <> held_out
)
SELECT
    fold, block, term, count(*) AS doc_count, sum(tf)::BIGINT AS total_count,
    ln((1 + max(n_fitted)) / (1 + count(*))) + 1 AS idf,
    row_number() OVER (PARTITION BY fold, block ORDER BY sum(tf) DESC, term) AS place
FROM fitted JOIN title_terms USING (id)
GROUP BY fold, block, term
HAVING count(*) >= if(block = 'word', 2, 3)
