SELECT tag, id, 'orphan' AS problem FROM paper_vectors ANTI JOIN papers USING (id)
UNION
SELECT tag, id, 'missing'
FROM (SELECT tag, id FROM papers, (SELECT DISTINCT tag FROM paper_vectors))
ANTI JOIN paper_vectors USING (tag, id)
UNION
SELECT tag, id, 'not_finite' FROM paper_vectors SEMI JOIN papers USING (id)
WHERE len([x FOR x IN embedding IF isfinite(x)]) < len(embedding)
