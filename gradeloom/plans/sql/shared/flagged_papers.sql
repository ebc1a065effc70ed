-- Papers with their role, their front-matter flags and their normalised title.
SELECT
    papers.*,
    coalesce(split = 'train' AND label BETWEEN 1 AND 5, false) AS is_graded,
    coalesce(is_graded AND fold BETWEEN 0 AND 4, false) AS is_fittable,
    split <> 'train' AS is_test,
    CASE WHEN split = 'train' THEN 'oof' ELSE 'test' END AS paper_half,
    coalesce(venue IN (SELECT venue FROM papers WHERE split <> 'train'), false) AS is_tv,
    lower(coalesce(title, '')) AS lower_title,
    regexp_replace(lower_title, '[\s\v\x{85}\p{Z}]+', ' ', 'g') AS spaced_title,
    regexp_matches(spaced_title, '[0-9](st|nd|rd|th) international (conference|workshop|symposium)')
        AS is_numbered_event,
    is_numbered_event OR regexp_matches(
        spaced_title, 'proceedings? of the|foreword|preface|editorial|table of contents'
    ) AS is_frontmatter,
    CASE
        WHEN contains(lower_title, 'artificial intelligence in medicine') THEN 0
        WHEN is_numbered_event THEN 1
        WHEN contains(lower_title, 'proceedings')
            AND regexp_matches(lower_title, 'workshop|conference|symposium|co-located') THEN 1
        WHEN contains(lower_title, 'co-located with') THEN 1
        ELSE 0
    END AS rule_flag,
    trim(regexp_replace(
        replace(replace(replace(lower_title, '&amp;', ' and '), '&apos;', ' '), '&quot;', ' '),
        '[^a-z0-9+-]+', ' ', 'g'
    )) AS clean_title,
    regexp_extract_all(lower_title, '[\p{L}\p{N}_]{2,}') AS words
FROM papers
