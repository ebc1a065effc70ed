-- uses: flagged_papers, finite_scores
SELECT
    id, paper_half AS half, score, if(is_test, NULL, flagged_papers.label) AS label,
    is_tv AND NOT is_test AS is_tv, is_frontmatter, pos
FROM flagged_papers
LEFT JOIN (SELECT id, score FROM finite_scores WHERE model = 'bank_stack') USING (id)
LEFT JOIN output_template USING (id)
