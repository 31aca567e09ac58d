-- The first record of each id in a table, junk aside.
WITH first_records AS (
    SELECT * FROM $1 WHERE NOT ${is_junk}
    QUALIFY arrival = min(arrival) OVER (PARTITION BY ticket_id)
)
SELECT * FROM ${with_synthetic_ids(first_records)}
