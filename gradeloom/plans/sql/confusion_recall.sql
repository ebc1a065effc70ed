-- uses: labelled_scores
SELECT
    model, truth::INT AS label, guess::INT AS predicted,
    count(*) FILTER (labelled_scores.label = truth AND tuned = guess) AS n_papers,
    n_papers / nullif(count(*) FILTER (labelled_scores.label = truth), 0) AS label_share
FROM labelled_scores, range(1, 6) AS truths (truth), range(1, 6) AS guesses (guess)
GROUP BY model, truth, guess
