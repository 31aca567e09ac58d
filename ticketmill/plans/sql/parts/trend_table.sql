-- The weekly trend table for a table of tickets.
SELECT
    week_start, category, building, tickets_opened, tickets_resolved,
    ${half_even(resolved_points, tickets_opened)} / 100 AS resolution_rate_pct,
    ${half_even(all_cents, costed)} / 100 AS avg_cost,
    ${half_even(all_hundredths, timed)} / 100 AS avg_resolution_hrs
FROM (
    SELECT
        week_start, category, building,
        count(*) AS tickets_opened,
        count(*) FILTER (is_resolved) AS tickets_resolved,
        10000 * tickets_resolved AS resolved_points,
        sum(cents) AS all_cents,
        count(cents) AS costed,
        sum(hundredths) AS all_hundredths,
        count(hundredths) AS timed
    FROM ${grouped($1)}
    WHERE created_at IS NOT NULL
    GROUP BY week_start, category, building
)
