SELECT
    row_number() OVER (ORDER BY delivered_at, source_file, record_no)::INTEGER AS position,
    source_file,
    record_no,
    * EXCLUDE (source_file, record_no, delivered_at)
FROM raw_tickets
QUALIFY position <= 100
