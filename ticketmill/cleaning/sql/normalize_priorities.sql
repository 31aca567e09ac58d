SELECT source_file, record_no, ${as_priority(priority)} AS priority FROM raw_tickets
