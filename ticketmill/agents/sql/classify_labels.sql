WITH texts AS (SELECT raw AS text FROM ${unmapped_labels})
SELECT
    text AS raw,
    if(confidence >= 0.5, category, NULL) AS canonical,
    'new' AS origin,
    coalesce(confidence, 0) AS confidence,
    (row_number() OVER (ORDER BY text) + 24) // 25 AS batch_no
FROM texts LEFT JOIN ${keyword_scores(texts)} USING (text)
UNION ALL
SELECT raw, canonical, 'cache', NULL, NULL FROM ${latest_mapping}
