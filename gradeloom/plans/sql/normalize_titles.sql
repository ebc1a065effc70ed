-- uses: flagged_papers
SELECT id, clean_title FROM flagged_papers
