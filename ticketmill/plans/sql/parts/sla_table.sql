-- The SLA table for a table of tickets.
SELECT
    category, building, priority, total_tickets, resolved_tickets, sla_breached,
    total_tickets - sla_breached AS sla_met,
    ${half_even(breach_points, total_tickets)} / 100 AS breach_rate_pct,
    ${half_even(all_hundredths, timed)} / 100 AS avg_resolution_hrs,
    round_even(middle, 0) / 100 AS median_resolution_hrs
FROM (
    SELECT
        category, building, priority,
        count(*) AS total_tickets,
        count(*) FILTER (is_resolved) AS resolved_tickets,
        count(*) FILTER (is_sla_breached) AS sla_breached,
        10000 * sla_breached AS breach_points,
        sum(hundredths) AS all_hundredths,
        count(hundredths) AS timed,
        median(hundredths) AS middle
    FROM ${grouped($1)}
    WHERE sla_hours IS NOT NULL
    GROUP BY category, building, priority
)
