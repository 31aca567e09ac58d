WITH originals AS (SELECT *, ${is_junk} AS is_junk FROM ${bronze})
SELECT
    record.source_file,
    record.record_no,
    record._row_hash AS row_hash,
    CASE
        WHEN record.arrival <> originals.arrival THEN 'copy'
        WHEN is_junk THEN 'junk'
        WHEN record.arrival <> ticket.arrival THEN 'duplicate_id'
        ELSE 'kept'
    END AS fate,
    if(is_junk, NULL, ticket._row_hash) AS silver_row_hash,
    if(is_junk, NULL, ticket.ticket_id) AS silver_ticket_id
FROM ${deliveries} AS record
JOIN originals ON originals._row_hash = record._row_hash
LEFT JOIN (SELECT * EXCLUDE (is_junk) FROM ${survivors(originals)}) AS ticket
    ON ticket.delivered_id IS NOT DISTINCT FROM originals.ticket_id
