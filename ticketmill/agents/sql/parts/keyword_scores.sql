-- The best category for each distinct text of a table in which a term occurs.
WITH spaced_texts AS (
    SELECT text, regexp_extract_all(lower(text), '[\pL\p{Nd}]+').array_to_string(' ') AS words
    FROM (SELECT DISTINCT text FROM $1)
),
spaced_terms AS (
    SELECT *, regexp_extract_all(lower(term), '[\pL\p{Nd}]+').array_to_string(' ') AS phrase
    FROM taxonomy_terms
)
SELECT
    text,
    category,
    count(*)::INTEGER AS hits,
    count(*) / sum(count(*)) OVER (PARTITION BY text) AS confidence
FROM spaced_texts
JOIN spaced_terms ON phrase <> '' AND contains(' ' || words || ' ', ' ' || phrase || ' ')
GROUP BY text, category
QUALIFY row_number() OVER (PARTITION BY text ORDER BY count(*) DESC, min(term_id)) = 1
