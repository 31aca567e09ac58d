SELECT source_file, record_no, category, description, swapped FROM ${swaps_repaired(raw_tickets)}
