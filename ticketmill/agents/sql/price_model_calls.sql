SELECT
    call_id, agent_name, action, model, tokens_in, tokens_out, latency_ms, created_at,
    round(
        tokens_in * coalesce(price_in, 0.15)::DECIMAL(16, 6)
        + tokens_out * coalesce(price_out, 0.60)::DECIMAL(16, 6)
    )::BIGINT / 1e6 AS cost_usd,
    price_in IS NULL AS default_priced
FROM model_calls LEFT JOIN model_prices USING (model)
