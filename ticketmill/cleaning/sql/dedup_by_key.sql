SELECT source_file, record_no, ticket_id, status, cost, count(*) OVER same_id AS records
FROM (SELECT * REPLACE (nullif(ticket_id, '') AS ticket_id) FROM raw_tickets)
WINDOW same_id AS (PARTITION BY ticket_id)
QUALIFY row_number() OVER (same_id ORDER BY delivered_at, source_file, record_no) = 1
