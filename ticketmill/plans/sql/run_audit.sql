WITH bronze AS ${bronze}, silver AS ${silver},
counts AS (
    SELECT
        (SELECT count(*) FROM raw_tickets) AS delivered,
        (SELECT count(*) FROM bronze) AS stored,
        (SELECT count(*) FROM bronze WHERE ${is_junk}) AS junk,
        (SELECT count(*) FROM silver) AS tickets,
        sum(size)::BIGINT AS gold_rows
    FROM ${layer_sizes(bronze, silver)} AS sizes(name, size)
    WHERE name LIKE 'gold.%'
)
SELECT
    refresh_no, stage, 'SUCCESS' AS status, rows_in, rows_out, rows_dropped,
    if(stage = 'gold', 0, rows_in - rows_out - rows_dropped) AS rows_deduped,
    NULL::VARCHAR AS error_message
FROM (
    SELECT refresh_no, unnest([
        {stage: 'bronze', rows_in: delivered, rows_out: newly_stored, rows_dropped: 0},
        {stage: 'silver', rows_in: stored, rows_out: tickets, rows_dropped: junk},
        {stage: 'gold', rows_in: tickets, rows_out: gold_rows, rows_dropped: 0}
    ], recursive := true)
    FROM (SELECT *, unnest([1, 2]) AS refresh_no, unnest([stored, 0]) AS newly_stored FROM counts)
)
