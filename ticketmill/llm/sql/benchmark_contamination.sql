WITH docs AS (
    SELECT doc_id, regexp_extract_all(${ascii_lower(text)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, regexp_extract_all(${ascii_lower(text)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
), item_windows AS (
    SELECT item_id, size, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda start: array_to_string(words[start:start + size - 1], ' ')
    )) AS passage
    FROM (SELECT *, least(len(words), 13) AS size FROM items WHERE len(words) > 0)
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS first, unnest(list_transform(
        range(1, len(words) - size + 2),
        lambda start: array_to_string(words[start:start + size - 1], ' ')
    )) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT size) FROM item_windows)) AS size FROM docs)
), hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(first, first + size)) AS place
    FROM doc_windows JOIN item_windows USING (passage)
)
SELECT
    doc_id,
    n_words,
    count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
