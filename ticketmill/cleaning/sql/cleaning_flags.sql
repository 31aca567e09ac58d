WITH records AS ${hashed(raw_tickets)}
SELECT source_file, record_no, _cleaning_flags AS cleaning_flags FROM ${cleaned(records)}
