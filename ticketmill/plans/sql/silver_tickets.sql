SELECT
    ticket_id, created_at, resolved_at, category, priority, status, building, description,
    submitted_by, assigned_to, resolution_notes, cost, sla_hours, resolution_hours,
    is_sla_breached, is_resolved, _bronze_row_hash, _cleaning_flags
FROM ${silver}
