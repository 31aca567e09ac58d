WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY site, stage ORDER BY started_at, run_id) AS nth
    FROM stage_runs
),
runs AS (
    SELECT
        *,
        nth - coalesce(max(nth) FILTER (status IS DISTINCT FROM 'FAILED') OVER so_far, 0) AS streak,
        min(started_at) FILTER (status = 'SUCCESS') OVER from_here AS recovered_at
    FROM placed
    WINDOW
        so_far AS (PARTITION BY site, stage ORDER BY nth),
        from_here AS (PARTITION BY site, stage ORDER BY nth DESC)
)
SELECT
    site,
    stage,
    count(*) AS runs,
    count(*) FILTER (status = 'SUCCESS') AS succeeded,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) - succeeded - failed AS unfinished,
    count(*) FILTER (finished_at > started_at + INTERVAL 30 MINUTE) AS slow_runs,
    max(streak) AS longest_failure_streak,
    sum(epoch_us(recovered_at) - epoch_us(started_at)) FILTER (status = 'FAILED') / 1e6
        / (60 * count(recovered_at) FILTER (status = 'FAILED')) AS avg_recovery_minutes
FROM runs
GROUP BY site, stage
