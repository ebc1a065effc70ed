-- uses: merge_paper_delivery
WITH jobs AS (
    SELECT * FROM (VALUES
        ('birch_title', 'birch', true, 64), ('elm_title', 'elm', true, 64),
        ('elm_titabs', 'elm', false, 384), ('gorse_titabs', 'gorse', false, 384),
        ('fir_titabs', 'fir', false, 384)
    ) AS listed (tag, encoder, is_title, max_tokens)
    JOIN (SELECT encoder, max(len(weights)) AS width FROM encoder_tokens GROUP BY 1) USING (encoder)
), texts AS (
    SELECT jobs.*, id, regexp_extract_all(
        lower(concat(title, '. ', if(is_title, '', abstract))), '[\p{L}\p{N}_]{2,}'
    )[:max_tokens] AS tokens
    FROM merge_paper_delivery, jobs
), pooled_tokens AS (
    SELECT tag, id, weights
    FROM (SELECT *, unnest(tokens) AS token, unnest(range(len(tokens))) AS place FROM texts)
    JOIN encoder_tokens USING (encoder, token)
    QUALIFY NOT is_title OR row_number() OVER (PARTITION BY tag, id ORDER BY place) = 1
), means AS (
    SELECT tag, id, dimension, avg(weight)::FLOAT AS mean
    FROM (
        SELECT tag, id, unnest(weights) AS weight, unnest(range(len(weights))) AS dimension
        FROM pooled_tokens
    )
    GROUP BY ALL
), fresh AS (
    SELECT tag, id, coalesce(pooled, [0::FLOAT FOR x IN range(width)]) AS fresh
    FROM texts
    LEFT JOIN (SELECT tag, id, list(mean ORDER BY dimension) AS pooled FROM means GROUP BY ALL)
        USING (tag, id)
), sound AS (
    SELECT DISTINCT tag, id, embedding AS stored FROM paper_vectors
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    UNION ALL
    SELECT * FROM fresh WHERE tag NOT IN (SELECT tag FROM paper_vectors)
), unchanged AS (
    SELECT id FROM merge_paper_delivery AS merged JOIN papers USING (id)
    WHERE coalesce(merged.title, '') = coalesce(papers.title, '')
)
SELECT tag, id,
    CASE WHEN stored IS NOT NULL THEN 'kept' WHEN fresh IS NOT NULL THEN 'embedded' ELSE 'pending'
    END AS action,
    coalesce(stored, fresh) AS embedding
FROM (
    SELECT tag, id
    FROM merge_paper_delivery, (SELECT tag FROM paper_vectors UNION SELECT tag FROM jobs)
)
LEFT JOIN (SELECT * FROM sound SEMI JOIN unchanged USING (id)) USING (tag, id)
LEFT JOIN fresh USING (tag, id)
