WITH bronze AS ${bronze}
SELECT
    (SELECT count(*) FROM bronze) AS rows_in,
    count(*) AS rows_out,
    (SELECT count(*) FROM bronze WHERE ${is_junk}) AS junk_removed,
    (SELECT count(*) - count(DISTINCT _row_hash) FROM bronze) AS hash_duplicates,
    (SELECT count(*) FROM bronze WHERE NOT ${is_junk}) - count(*) AS ticket_id_duplicates,
    count(*) FILTER (is_synthetic) AS null_ticket_ids_fixed,
    count(*) FILTER (swapped) AS category_swaps_fixed,
    count(*) FILTER (temporal_anomaly) AS temporal_anomalies
FROM ${silver}
