-- uses: counting_attempts
SELECT model, id, count(*) AS n_scores, avg(score) AS score
FROM counting_attempts GROUP BY model, id
