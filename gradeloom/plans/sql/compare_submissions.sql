-- uses: usable_submissions
WITH old AS (
    SELECT * FROM usable_submissions WHERE submission = 'previous_best'
), joined AS (
    SELECT new.submission AS bucket, old.label, new.label AS predicted,
        new.pos = old.pos AS in_place,
        (SELECT count(*) FROM old) AS n_old
    FROM usable_submissions new LEFT JOIN old USING (id)
    WHERE new.submission <> 'previous_best'
), pairs AS (
    SELECT * FROM joined WHERE label IS NOT NULL
)
SELECT
    bucket AS submission,
    count(label) AS n_matched,
    count(*) - n_matched AS only_new,
    any_value(n_old) - n_matched AS only_old,
    only_old = 0 AND count(*) FILTER (in_place) = count(*) AS same_order,
    count(*) FILTER (label <> predicted) AS n_different,
    avg((label = predicted)::INT) AS agreement,
    any_value(kappa) AS kappa
FROM joined LEFT JOIN (${pair_kappas}) USING (bucket)
GROUP BY bucket
