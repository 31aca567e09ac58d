SELECT
    agent_name, model, calls, usable_calls, invalid_calls, items,
    usable_calls / calls AS compliance,
    latencies[(50 * len(latencies) + 99) // 100] AS p50_latency_ms,
    latencies[(95 * len(latencies) + 99) // 100] AS p95_latency_ms,
    millionths / 1e6 / nullif(items, 0) AS cost_per_item
FROM (
    SELECT
        agent_name,
        coalesce(model, 'unknown') AS model,
        count(*) AS calls,
        count(*) FILTER (len(items) > 0) AS usable_calls,
        count(*) FILTER (NOT json_valid(response)) AS invalid_calls,
        sum(len(items))::BIGINT AS items,
        list(latency_ms ORDER BY latency_ms) FILTER (latency_ms IS NOT NULL) AS latencies,
        sum((cost_usd * 1e6)::BIGINT) AS millionths
    FROM ${answered_calls} JOIN (SELECT call_id, cost_usd FROM ${price_model_calls}) USING (call_id)
    GROUP BY ALL
)
