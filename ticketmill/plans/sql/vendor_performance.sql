WITH silver AS ${silver},
vendors AS (
    SELECT
        assigned_to,
        count(*) AS total_tickets,
        count(*) FILTER (is_resolved) AS resolved_tickets,
        sum(hundredths) AS all_hundredths,
        count(hundredths) AS timed,
        sum(cents) AS all_cents,
        count(cents) AS costed,
        10000 * count(*) FILTER (is_sla_breached) AS breach_points,
        count(is_sla_breached) AS with_outcome
    FROM silver
    WHERE assigned_to IS NOT NULL
    GROUP BY assigned_to
)
SELECT
    assigned_to, total_tickets, resolved_tickets,
    ${half_even(all_hundredths, timed)} / 100 AS avg_resolution_hrs,
    ${half_even(all_cents, costed)} / 100 AS avg_cost,
    all_cents / 100 AS total_cost,
    ${half_even(breach_points, with_outcome)} / 100 AS sla_breach_rate_pct,
    (
        SELECT category FROM silver
        WHERE silver.assigned_to = vendors.assigned_to AND category IS NOT NULL
        GROUP BY category ORDER BY count(*) DESC, category LIMIT 1
    ) AS top_category
FROM vendors
