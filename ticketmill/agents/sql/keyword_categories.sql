WITH texts AS (
    SELECT source_file, record_no, if(length(category) > 50, category, description) AS text
    FROM raw_tickets
)
SELECT
    source_file, record_no, category,
    coalesce(hits, 0) AS hits,
    coalesce(confidence, 0) AS confidence
FROM texts LEFT JOIN ${keyword_scores(texts)} USING (text)
