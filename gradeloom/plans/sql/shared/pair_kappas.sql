-- Kappa per "bucket" of a preceding table "pairs", from observed and expected rank distances.
WITH ranks AS (
    SELECT bucket, value, rank() OVER (PARTITION BY bucket ORDER BY value) AS place
    FROM (SELECT bucket, label AS value FROM pairs UNION SELECT bucket, predicted FROM pairs)
)
SELECT
    pairs.bucket,
    count(*) AS n_papers,
    1 - avg((a.place - b.place) ^ 2) / nullif(
        avg(a.place ^ 2) + avg(b.place ^ 2) - 2 * avg(a.place) * avg(b.place), 0
    ) AS kappa
FROM pairs
JOIN ranks a ON a.bucket = pairs.bucket AND a.value = label
JOIN ranks b ON b.bucket = pairs.bucket AND b.value = predicted
GROUP BY pairs.bucket
