SELECT
    category,
    priority,
    count(is_sla_breached) AS total_tickets,
    count(*) FILTER (is_sla_breached) AS sla_breaches,
    100 * sla_breaches / nullif(total_tickets, 0) AS breach_rate
FROM ${lenient}
WHERE category IS NOT NULL AND priority IS NOT NULL
GROUP BY category, priority
