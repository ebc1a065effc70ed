WITH objects AS (
    SELECT shard_id, CASE WHEN json_valid(body) THEN body::JSON END AS body FROM abstract_cache
), entries AS (
    SELECT
        shard_id,
        unnest(json_keys(body)) AS key,
        unnest(json_extract(body, '$.*')) AS value,
        unnest(range(len(json_keys(body)))) AS place
    FROM objects
    WHERE json_type(body) = 'OBJECT'
)
SELECT
    try_cast(key AS BIGINT) AS id,
    CASE WHEN json_type(value) = 'VARCHAR' THEN value ->> '$' ELSE '' END AS abstract,
    shard_id
FROM entries
WHERE regexp_full_match(key, '0|[1-9][0-9]*') AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY shard_id DESC, place DESC) = 1
