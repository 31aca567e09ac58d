WITH advice AS (
    SELECT agent_name, arg_max(len(items), call_id) AS items FROM ${answered_calls} GROUP BY ALL
),
advisers(agent_name, rows_examined) AS (
    VALUES
        ('data_quality', (SELECT count(*) FROM ${bronze})),
        ('gold_design', (SELECT count(*) FROM ${silver}))
)
SELECT agent_name, rows_examined, 1 AS calls_logged, coalesce(items, 0) AS proposals_saved
FROM advisers LEFT JOIN advice USING (agent_name)
UNION ALL
SELECT 'semantic_classifier', (SELECT count(*) FROM ${distinct_labels}), (count(*) + 24) // 25, 1
FROM ${unmapped_labels}
