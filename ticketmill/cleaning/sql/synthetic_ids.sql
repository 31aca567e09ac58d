WITH records AS ${deliveries}
SELECT source_file, record_no, ticket_id, is_synthetic FROM ${with_synthetic_ids(records)}
