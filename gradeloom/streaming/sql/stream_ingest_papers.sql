-- uses: ingest_paper_csv
SELECT * FROM ingest_paper_csv
