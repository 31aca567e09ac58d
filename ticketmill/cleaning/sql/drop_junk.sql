SELECT source_file, record_no, ticket_id, submitted_by, category
FROM raw_tickets
WHERE NOT ${is_junk}
