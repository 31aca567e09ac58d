SELECT
    coalesce(agent_name, 'ALL') AS agent_name,
    grouping(agent_name) = 1 AS is_total,
    count(*) AS calls,
    sum(tokens_in)::BIGINT AS total_tokens_in,
    sum(tokens_out)::BIGINT AS total_tokens_out,
    sum((cost_usd * 1e6)::BIGINT) / 1e6 AS total_cost,
    sum(latency_ms) / count(latency_ms) AS avg_latency_ms
FROM ${price_model_calls}
GROUP BY ROLLUP (agent_name)
