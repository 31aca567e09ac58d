SELECT source_file, record_no, cost, sla_hours FROM ${typed(raw_tickets)}
