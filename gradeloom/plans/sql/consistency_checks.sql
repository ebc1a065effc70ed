-- uses: split_overlap_audit
WITH test AS (
    SELECT id FROM flagged_papers WHERE is_test
), counts (check_name, findings) AS (
    SELECT 'repeated_ids', count(*) FROM (SELECT id FROM papers GROUP BY id HAVING count(*) > 1)
    UNION ALL
    SELECT 'train_without_label', count(*) FROM flagged_papers WHERE NOT is_test AND NOT is_graded
    UNION ALL
    SELECT 'graded_without_fold', count(*) FROM flagged_papers WHERE is_graded AND NOT is_fittable
    UNION ALL
    SELECT 'shared_titles', count(*) FROM split_overlap_audit WHERE kind = 'title'
    UNION ALL
    SELECT 'shared_dois', count(*) FROM split_overlap_audit WHERE kind = 'doi'
    UNION ALL
    SELECT 'test_not_in_template', count(*) FROM test ANTI JOIN output_template USING (id)
    UNION ALL
    SELECT 'template_not_in_test', count(*) FROM output_template ANTI JOIN test USING (id)
)
SELECT *, findings = 0 AS passed FROM counts
