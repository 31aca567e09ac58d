SELECT
    source_file,
    record_no,
    ${tuesday(created_at)} AS week_start,
    left(created_at::VARCHAR, 7) AS created_month
FROM ${typed(raw_tickets)}
