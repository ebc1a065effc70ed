-- uses: label_distributions
SELECT
    submission,
    train.label,
    count(*) FILTER (s.label = train.label) AS n_predicted,
    100 * n_predicted / count(*) AS predicted_percent,
    avg(s.label) AS mean_label,
    n_papers AS n_train,
    100 * share AS train_percent,
    predicted_percent - train_percent AS shift
FROM submissions s, label_distributions train
WHERE s.label BETWEEN 1 AND 5 AND target = 'train'
GROUP BY submission, train.label, n_papers, share
