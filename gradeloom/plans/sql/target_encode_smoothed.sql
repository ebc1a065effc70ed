-- uses: flagged_papers
WITH keyed AS (
    SELECT *, coalesce(venue, 'unknown') AS venue_key,
        venue_key || '_' || floor(coalesce(year, 2020) / 2)::BIGINT AS venue_year,
        avg(label) FILTER (is_fittable) OVER () AS overall
    FROM flagged_papers
    WHERE is_fittable OR is_test
)
SELECT
    id, paper_half AS half, venue_year,
    (
        SELECT (coalesce(sum(o.label), 0) + 10 * p.overall) / (count(*) + 10) FROM keyed o
        WHERE o.is_fittable AND o.venue_key = p.venue_key AND (p.is_test OR o.fold <> p.fold)
    ) AS te_venue,
    (
        SELECT (coalesce(sum(o.label), 0) + 15 * p.overall) / (count(*) + 15) FROM keyed o
        WHERE o.is_fittable AND o.venue_year = p.venue_year AND (p.is_test OR o.fold <> p.fold)
    ) AS te_venue_year
FROM keyed p
