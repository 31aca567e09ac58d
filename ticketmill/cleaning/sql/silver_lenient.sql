SELECT
    source_file, record_no, ticket_id, created_at, resolved_at, category, priority, status,
    building, description, submitted_by, assigned_to, resolution_notes, cost_text AS cost,
    cents / 100 AS cost_cleaned, sla_hours, resolution_hours, is_sla_breached, is_resolved
FROM ${lenient}
