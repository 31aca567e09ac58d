SELECT source_file, record_no, ${as_category(category)} AS category FROM raw_tickets
