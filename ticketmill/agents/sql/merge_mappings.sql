WITH answers AS (
    SELECT * FROM ${confidence_gate}
    QUALIFY row_number() OVER (PARTITION BY raw ORDER BY call_id DESC, position DESC) = 1
)
SELECT
    raw,
    if(call_id IS NULL, cached.canonical, answers.canonical) AS canonical,
    cached.canonical AS cached_canonical,
    CASE
        WHEN call_id IS NULL THEN 'cache'
        WHEN proposal_id IS NULL THEN 'new'
        ELSE 'both'
    END AS origin
FROM ${latest_mapping} AS cached FULL JOIN answers USING (raw)
