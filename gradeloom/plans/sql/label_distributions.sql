-- uses: flagged_papers
WITH winning AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS label,
        unnest([0.409, 0.174, 0.159, 0.094, 0.163])::DOUBLE AS share
), counted AS (
    SELECT target, label, count(id) FILTER (target = 'train' OR is_tv) AS n_papers
    FROM (SELECT label, unnest(['train', 'tv']) AS target FROM winning)
    LEFT JOIN (SELECT * FROM flagged_papers WHERE is_graded) USING (label)
    GROUP BY target, label
), shares AS (
    SELECT *, n_papers / nullif(sum(n_papers) OVER (PARTITION BY target), 0) AS share FROM counted
), blends AS (
    SELECT 'blend_' || a AS target, label,
        a::DOUBLE * winning.share + (1 - a::DOUBLE) * shares.share AS amount
    FROM (SELECT *, unnest([0.3, 0.5, 0.7]) AS a FROM winning) AS winning JOIN shares USING (label)
    WHERE shares.target = 'tv'
)
SELECT * FROM shares
UNION ALL SELECT 'winning', label, NULL, share FROM winning
UNION ALL SELECT target, label, NULL, amount / sum(amount) OVER (PARTITION BY target) FROM blends
