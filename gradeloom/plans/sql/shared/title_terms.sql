-- uses: flagged_papers
-- How often each word and character n-gram occurs in each title.
WITH word_starts AS (
    SELECT id, words, unnest(range(1, len(words) + 1)) AS start FROM flagged_papers
), pieces AS (
    SELECT id, ' ' || unnest(regexp_extract_all(spaced_title, '[^ ]+')) || ' ' AS piece
    FROM flagged_papers
), char_starts AS (
    SELECT id, piece, unnest(range(1, length(piece) + 1)) AS start FROM pieces
)
SELECT id, 'word' AS block, array_to_string(words[start:start + n - 1], ' ') AS term, n,
    count(*) AS tf
FROM word_starts, range(1, 4) AS widths (n) WHERE start + n - 1 <= len(words) GROUP BY ALL
UNION ALL
SELECT id, 'char', substring(piece, start, n), n, count(*)
FROM char_starts, range(3, 7) AS widths (n) WHERE start + n - 1 <= length(piece) GROUP BY ALL
