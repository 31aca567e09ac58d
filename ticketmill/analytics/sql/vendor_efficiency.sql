SELECT
    assigned_to,
    count(*) AS assigned_tickets,
    sum(hundredths) / 100 / count(hundredths) AS avg_resolution_hours,
    sum(cents) / 100 / count(cents) AS avg_cost,
    100 * count(*) FILTER (is_sla_breached) / nullif(count(is_sla_breached), 0) AS sla_breach_rate
FROM ${lenient}
WHERE assigned_to IS NOT NULL
GROUP BY assigned_to
