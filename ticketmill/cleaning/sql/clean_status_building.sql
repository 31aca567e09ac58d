SELECT source_file, record_no, status, building, is_resolved FROM ${typed(raw_tickets)}
