-- uses: usable_submissions
SELECT new.submission, old.label AS old_label, new.label AS new_label, count(*) AS n_papers
FROM usable_submissions new JOIN usable_submissions old USING (id)
WHERE old.submission = 'previous_best' AND new.submission <> 'previous_best'
GROUP BY ALL
