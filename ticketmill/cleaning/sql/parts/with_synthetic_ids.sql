-- A table's records, those without an id numbered in the order of arrival.
SELECT * REPLACE (if(
    is_synthetic,
    printf('TKT-SYNTH-%04d', row_number() OVER (PARTITION BY is_synthetic ORDER BY arrival)),
    ticket_id
) AS ticket_id), ticket_id AS delivered_id
FROM (SELECT *, coalesce(${stripped(ticket_id)}, '') = '' AS is_synthetic FROM $1)
