SELECT
    column_name, total_rows, null_count,
    ${half_even(null_tenths, total_rows)} / 10 AS null_pct,
    distinct_count
FROM (
    SELECT
        column_name,
        count(arrival) AS total_rows,
        count(arrival) - count(value) AS null_count,
        1000 * null_count AS null_tenths,
        count(DISTINCT value) AS distinct_count
    FROM ${ticket_fields} LEFT JOIN ${bronze_cells} USING (column_name)
    GROUP BY column_name
)
