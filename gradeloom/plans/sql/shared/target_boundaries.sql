-- uses: label_distributions
SELECT target, s[1] AS b1, b1 + s[2] AS b2, b2 + s[3] AS b3, b3 + s[4] AS b4
FROM (SELECT target, list(share ORDER BY label) AS s FROM label_distributions GROUP BY target)
