-- uses: ingest_paper_csv
SELECT *, 'kept' AS outcome FROM papers ANTI JOIN ingest_paper_csv USING (id)
UNION ALL BY NAME
SELECT delivered.*, abstract, fold, if(papers.id IS NULL, 'inserted', 'replaced') AS outcome
FROM ingest_paper_csv AS delivered LEFT JOIN papers ON papers.id = delivered.id
