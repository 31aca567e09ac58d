SELECT
    _bronze_row_hash, ticket_id, created_at, category, building, status, assigned_to, cost,
    is_sla_breached
FROM ${silver}
WHERE priority = 'Critical' AND created_at >= '2024-10-01' AND created_at < '2025-01-01'
