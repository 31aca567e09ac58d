-- The names of the thirteen ticket fields.
SELECT column_name
FROM (DESCRIBE SELECT * EXCLUDE (source_file, record_no, delivered_at) FROM raw_tickets)
