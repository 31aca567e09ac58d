WITH states AS (
    SELECT DISTINCT
        ticket_id, changed_at, change_id, op = 'D' AS is_delete,
        lower(${as_label(image.status)}) AS status,
        nullif(image.assigned_to, '') AS assigned_to
    FROM ticket_changes
),
compared AS (
    SELECT
        *,
        lead(changed_at) OVER ticket AS next_change,
        lag([is_delete::VARCHAR, status, assigned_to]) OVER ticket
            IS DISTINCT FROM [is_delete::VARCHAR, status, assigned_to] AND NOT is_delete AS begins
    FROM states
    WINDOW ticket AS (PARTITION BY ticket_id ORDER BY changed_at, change_id)
),
numbered AS (
    SELECT *, sum(begins::INTEGER) OVER so_far::INTEGER AS spell_no
    FROM compared
    WINDOW so_far AS (PARTITION BY ticket_id ORDER BY changed_at, change_id)
)
SELECT
    ticket_id, spell_no, status, assigned_to,
    min(changed_at) AS valid_from,
    last(next_change ORDER BY changed_at, change_id) AS valid_to,
    (epoch_us(valid_to) - epoch_us(valid_from)) / 1e6 / 3600 AS hours,
    count(*) AS changes
FROM numbered
WHERE NOT is_delete
GROUP BY ticket_id, spell_no, status, assigned_to
