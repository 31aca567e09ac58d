SELECT source_file, record_no, ${as_submitter(submitted_by)} AS submitted_by FROM raw_tickets
