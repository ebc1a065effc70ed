-- uses: csv_records
SELECT
    id, split, coalesce(title, '') AS title, coalesce(venue, 'unknown') AS venue, year,
    coalesce(authors, '') AS authors, coalesce(doi, '') AS doi, label
FROM csv_records
WHERE status = 'accepted'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
