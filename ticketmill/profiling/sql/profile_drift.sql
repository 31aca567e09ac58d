WITH cells AS (
    SELECT *, min(load_month) OVER (PARTITION BY column_name, value) AS first_month
    FROM ${bronze_cells}
),
months AS (
    SELECT
        column_name,
        load_month,
        count(*) AS total_rows,
        100 * (count(*) - count(value)) / count(*) AS null_pct,
        count(DISTINCT value) AS distinct_count,
        count(DISTINCT value) FILTER (first_month = load_month) AS new_values
    FROM cells
    GROUP BY column_name, load_month
)
SELECT
    column_name, load_month, total_rows, null_pct,
    lag(null_pct) OVER (PARTITION BY column_name ORDER BY load_month) AS previous_null_pct,
    distinct_count, new_values
FROM months
