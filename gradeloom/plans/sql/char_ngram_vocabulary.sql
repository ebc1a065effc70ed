-- uses: fold_terms
SELECT fold, term, doc_count, total_count, idf
FROM fold_terms WHERE block = 'char' AND place <= 50000
