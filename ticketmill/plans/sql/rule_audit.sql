WITH summary AS ${cleaning_summary}
SELECT
    'raw_ingestion' AS rule_name,
    'raw_tickets' AS source_table,
    'bronze.raw_tickets' AS target_table,
    rows_in AS rows_affected
FROM summary
UNION ALL
SELECT rule_name, 'bronze.raw_tickets', 'silver.tickets', rows_affected
FROM (
    SELECT
        junk_removed AS remove_junk,
        hash_duplicates + ticket_id_duplicates AS dedup_rows,
        null_ticket_ids_fixed AS fix_null_ids,
        category_swaps_fixed AS fix_category_swaps,
        temporal_anomalies AS validate_temporal
    FROM summary
) UNPIVOT (rows_affected FOR rule_name IN (COLUMNS(*)))
UNION ALL
SELECT unnest([
    'parse_dates', 'normalize_categories', 'normalize_priorities', 'clean_costs', 'clean_sla',
    'normalize_submitters', 'clean_status', 'clean_building', 'fix_encoding', 'compute_derived'
]), 'bronze.raw_tickets', 'silver.tickets', rows_out
FROM summary
UNION ALL
SELECT 'sla_aggregation', 'silver.tickets', 'gold.sla_performance', count(*)
FROM ${sla_performance}
UNION ALL
SELECT 'vendor_aggregation', 'silver.tickets', 'gold.vendor_performance', count(*)
FROM ${vendor_performance}
UNION ALL
SELECT 'volume_trend_aggregation', 'silver.tickets', 'gold.ticket_volume_trends', count(*)
FROM ${ticket_volume_trends}
