SELECT
    arg_min(source_file, arrival) AS source_file,
    arg_min(record_no, arrival) AS record_no,
    _row_hash AS row_hash,
    count(*) AS deliveries
FROM ${deliveries}
GROUP BY _row_hash
