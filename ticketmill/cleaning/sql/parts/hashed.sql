-- A table's records with empty fields as null, and with their hash.
SELECT *, sha256(array_to_string([coalesce(field, 'None') FOR field IN [
    ticket_id, created_at, resolved_at, category, priority, status, building, description,
    submitted_by, assigned_to, resolution_notes, cost, sla_hours
]], '|')) AS _row_hash
FROM (
    SELECT * REPLACE (
        nullif(ticket_id, '') AS ticket_id,
        nullif(created_at, '') AS created_at,
        nullif(resolved_at, '') AS resolved_at,
        nullif(category, '') AS category,
        nullif(priority, '') AS priority,
        nullif(status, '') AS status,
        nullif(building, '') AS building,
        nullif(description, '') AS description,
        nullif(submitted_by, '') AS submitted_by,
        nullif(assigned_to, '') AS assigned_to,
        nullif(resolution_notes, '') AS resolution_notes,
        nullif(cost, '') AS cost,
        nullif(sla_hours, '') AS sla_hours
    )
    FROM $1
)
