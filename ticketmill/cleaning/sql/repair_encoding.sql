SELECT source_file, record_no, description, resolution_notes, category
FROM ${text_repaired(raw_tickets)}
