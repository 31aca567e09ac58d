SELECT
    run_id,
    row_number() OVER (ORDER BY run_id DESC)::INTEGER AS position,
    site, stage, status, rows_in, rows_out, rows_dropped, rows_deduped,
    (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS duration_seconds
FROM stage_runs
QUALIFY position <= 10
