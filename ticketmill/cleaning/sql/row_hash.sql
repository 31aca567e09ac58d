SELECT source_file, record_no, _row_hash AS row_hash FROM ${hashed(raw_tickets)}
