WITH vendors AS (
    SELECT
        assigned_to, category, count(*) AS tickets,
        sum(cents) AS all_cents, count(cents) AS costed,
        sum(hundredths) AS all_hundredths, count(hundredths) AS timed,
        sum(is_sla_breached::INTEGER) AS missed, count(is_sla_breached) AS known
    FROM ${silver}
    WHERE assigned_to IS NOT NULL AND category IS NOT NULL
    GROUP BY ALL
)
SELECT
    assigned_to, category, tickets,
    rank() OVER (PARTITION BY category ORDER BY tickets DESC)::INTEGER AS volume_rank,
    all_cents / 100 / costed AS avg_cost,
    sum(all_cents) OVER peers / 100 / sum(costed) OVER peers AS peer_avg_cost,
    all_hundredths / 100 / timed AS avg_hours,
    sum(all_hundredths) OVER peers / 100 / sum(timed) OVER peers AS peer_avg_hours,
    missed / known AS breach_rate,
    sum(missed) OVER peers / sum(known) OVER peers AS peer_breach_rate
FROM vendors
WINDOW peers AS (
    PARTITION BY category
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
