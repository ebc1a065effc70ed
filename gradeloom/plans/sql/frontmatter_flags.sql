-- uses: flagged_papers
SELECT id, is_frontmatter, rule_flag FROM flagged_papers
