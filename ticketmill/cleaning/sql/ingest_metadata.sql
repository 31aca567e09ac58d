SELECT
    source_file AS _source_file,
    delivered_at AS _ingested_at,
    _row_hash,
    record_no AS _raw_row_number,
    delivered_at::DATE AS _ingest_date
FROM ${hashed(raw_tickets)}
