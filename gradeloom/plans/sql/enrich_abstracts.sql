-- uses: load_abstract_cache
SELECT
    id, split,
    coalesce(cache.abstract, '') AS cached_abstract,
    coalesce(title, '') || if(length(cached_abstract) > 20, '. ' || cached_abstract, '')
        AS full_text
FROM papers LEFT JOIN load_abstract_cache AS cache USING (id)
