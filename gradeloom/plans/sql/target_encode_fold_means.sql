-- uses: flagged_papers
SELECT
    held_out, id,
    CASE WHEN is_test THEN 'test' WHEN fold = held_out THEN 'validation' ELSE 'fit' END AS usage,
    coalesce(
        avg(label) FILTER (usage = 'fit') OVER (PARTITION BY held_out, coalesce(venue, 'na')),
        avg(label) FILTER (usage = 'fit') OVER (PARTITION BY held_out)
    ) AS venue_mean
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS held_out
    FROM flagged_papers WHERE is_fittable OR is_test)
