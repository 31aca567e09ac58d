-- All delivered records, numbered in the order of arrival.
SELECT *, row_number() OVER (ORDER BY delivered_at, source_file, record_no) AS arrival
FROM ${hashed(raw_tickets)}
