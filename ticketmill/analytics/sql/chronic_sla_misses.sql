WITH silver AS ${silver},
monthly AS (
    SELECT
        building, category, date_trunc('month', created_at) AS first_day,
        count(*) AS known, count(*) FILTER (is_sla_breached) AS missed
    FROM ${grouped(silver)}
    WHERE created_at IS NOT NULL AND is_sla_breached IS NOT NULL
    GROUP BY ALL
),
bad AS (
    SELECT * FROM monthly
    WINDOW estate AS (PARTITION BY first_day)
    QUALIFY missed * sum(known) OVER estate > known * sum(missed) OVER estate
),
marked AS (
    SELECT *, lag(first_day) OVER place + INTERVAL 1 MONTH IS DISTINCT FROM first_day AS begins
    FROM bad
    WINDOW place AS (PARTITION BY building, category ORDER BY first_day)
),
streaks AS (
    SELECT *, sum(begins::INTEGER) OVER (PARTITION BY building, category ORDER BY first_day) AS nth
    FROM marked
)
SELECT
    building, category,
    left(min(first_day)::VARCHAR, 7) AS first_month,
    left(max(first_day)::VARCHAR, 7) AS last_month,
    count(*)::INTEGER AS months,
    sum(known)::BIGINT AS tickets,
    sum(missed)::BIGINT AS breaches,
    100 * breaches / tickets AS breach_rate_pct
FROM streaks
GROUP BY building, category, nth
HAVING count(*) >= 3
