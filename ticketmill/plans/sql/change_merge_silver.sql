WITH deciding AS (
    SELECT ticket_id, change_id, op, image.* FROM ticket_changes
    QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY changed_at DESC, change_id DESC) = 1
),
images AS (
    SELECT * REPLACE (coalesce(ticket_id, '') AS ticket_id) FROM ${hashed(deciding)} WHERE op <> 'D'
)
SELECT
    ticket_id, created_at, resolved_at, category, priority, status, building, description,
    submitted_by, assigned_to, resolution_notes, cost, sla_hours, resolution_hours,
    is_sla_breached, is_resolved, _bronze_row_hash, _cleaning_flags, change_id
FROM ${cleaned(images)}
UNION ALL
SELECT *, NULL FROM ${silver_tickets} ANTI JOIN deciding USING (ticket_id)
