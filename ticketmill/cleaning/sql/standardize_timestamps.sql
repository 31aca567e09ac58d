SELECT source_file, record_no, created_at, resolved_at FROM ${typed(raw_tickets)}
