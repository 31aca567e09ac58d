-- One row per ticket field of each bronze row.
SELECT *
FROM (
    SELECT left(delivered_at::VARCHAR, 7) AS load_month, *
        EXCLUDE (source_file, record_no, delivered_at, _row_hash)
    FROM ${bronze}
) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (load_month, arrival))))
