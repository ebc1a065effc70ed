-- uses: csv_records
SELECT
    split,
    count(*) AS n_lines,
    count(*) FILTER (status = 'skipped') AS n_skipped,
    count(*) FILTER (status = 'rejected') AS n_rejected,
    count(*) FILTER (ok) AS n_accepted,
    count(*) FILTER (ok) - count(DISTINCT id) FILTER (ok) AS repeated_ids,
    count(*) FILTER (ok AND title IS NULL) AS missing_title,
    count(*) FILTER (ok AND venue IS NULL) AS missing_venue,
    count(*) FILTER (ok AND year_text IS NULL) AS missing_year,
    count(*) FILTER (ok AND authors IS NULL) AS missing_authors,
    count(*) FILTER (ok AND doi IS NULL) AS missing_doi,
    count(*) FILTER (ok AND year_text IS NOT NULL AND year IS NULL) AS unreadable_year
FROM (SELECT *, status = 'accepted' AS ok FROM csv_records)
GROUP BY split
