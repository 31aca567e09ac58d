-- The first delivery of each distinct record.
SELECT * FROM ${deliveries} QUALIFY arrival = min(arrival) OVER (PARTITION BY _row_hash)
