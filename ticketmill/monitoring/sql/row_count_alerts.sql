SELECT *, 100::HUGEINT * (rows_in - previous_rows_in) / nullif(previous_rows_in, 0) AS change_pct
FROM (
    SELECT
        run_id, site, stage, rows_in,
        lag(run_id) OVER series AS previous_run_id,
        lag(rows_in) OVER series AS previous_rows_in
    FROM stage_runs
    WHERE status = 'SUCCESS' AND rows_in IS NOT NULL
    WINDOW series AS (PARTITION BY site, stage ORDER BY started_at, run_id)
)
WHERE 5 * abs(rows_in - previous_rows_in) > abs(previous_rows_in)
