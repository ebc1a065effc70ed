WITH texts AS (
    SELECT *, coalesce(title, '') AS t, coalesce(abstract, '') AS a,
        '^[\s\v\x{85}\p{Z}]+|[\s\v\x{85}\p{Z}]+$' AS margins
    FROM papers
)
SELECT
    id,
    regexp_replace(t || '. ' || a, margins, '', 'g') AS title_abstract,
    'venue: ' || coalesce(venue, '') || '. ' || t AS venue_title,
    regexp_replace(venue_title || '. ' || a, margins, '', 'g') AS venue_title_abstract,
    'venue: ' || coalesce(venue, 'na') || ' | year: ' || coalesce(year, 2020) || ' | ' || t || '.'
        || if(length(a) > 20, ' ' || a, '') AS venue_year_text
FROM texts
