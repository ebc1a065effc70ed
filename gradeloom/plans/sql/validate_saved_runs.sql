-- uses: flagged_papers
WITH runs AS (
    SELECT DISTINCT run FROM saved_runs
), saved AS (
    SELECT *,
        coalesce(venue IN (SELECT venue FROM papers WHERE split <> 'train'), false) AS is_tv,
        regexp_matches(
            regexp_replace(lower(coalesce(title, '')), '[\s\v\x{85}\p{Z}]+', ' ', 'g'),
            '[0-9](st|nd|rd|th) international (conference|workshop|symposium)'
                || '|proceedings? of the|foreword|preface|editorial|table of contents'
        ) AS is_frontmatter
    FROM saved_runs
), faults AS (
    SELECT run, 'labels' AS check_name, id
    FROM (SELECT * FROM saved WHERE half = 'oof') s
    FULL JOIN (SELECT run, id, label FROM runs, papers WHERE split = 'train') p USING (run, id)
    WHERE s.id IS NULL OR p.id IS NULL OR s.label IS DISTINCT FROM p.label
    UNION ALL
    SELECT run, 'tv_mask', id FROM saved s JOIN flagged_papers p USING (id)
    WHERE half = 'oof' AND NOT is_test AND s.is_tv <> p.is_tv
    UNION ALL
    SELECT run, 'frontmatter', id FROM saved s JOIN flagged_papers p USING (id)
    WHERE half = 'test' AND s.is_frontmatter <> p.is_frontmatter
    UNION ALL
    SELECT run, 'ids', id
    FROM (SELECT * FROM saved WHERE half = 'test') s
    FULL JOIN (SELECT run, id, pos FROM runs, output_template) t USING (run, id)
    WHERE s.id IS NULL OR t.id IS NULL OR s.pos IS DISTINCT FROM t.pos
)
SELECT run, check_name, count(id) AS violations, violations = 0 AS passed
FROM (SELECT run, unnest(['labels', 'tv_mask', 'frontmatter', 'ids']) AS check_name FROM runs)
LEFT JOIN faults USING (run, check_name)
GROUP BY run, check_name
