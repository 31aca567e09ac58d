SELECT
    raw_rows, 13 AS raw_columns, clean_rows, junk_removed,
    raw_rows - junk_removed - clean_rows AS duplicates_removed,
    category_swaps_fixed, temporal_anomalies,
    ${half_even(breach_tenths, with_outcome)} / 10 AS breach_rate_pct
FROM (
    SELECT
        (SELECT count(*) FROM raw_tickets) AS raw_rows,
        (SELECT count(*) FROM raw_tickets WHERE ${is_junk}) AS junk_removed,
        count(*) AS clean_rows,
        count(*) FILTER (swapped) AS category_swaps_fixed,
        count(*) FILTER (temporal_anomaly) AS temporal_anomalies,
        1000 * count(*) FILTER (is_sla_breached) AS breach_tenths,
        count(is_sla_breached) AS with_outcome
    FROM ${lenient}
)
