WITH counted AS (
    SELECT column_name, value, count(*) AS occurrences
    FROM ${bronze_cells}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
SELECT column_name, row_number() OVER shown::INTEGER AS position, value, occurrences
FROM counted
WHERE column_name IN ('created_at', 'resolved_at') AND ${as_timestamp(value)} IS NULL
    OR column_name = 'category' AND ${as_category(value)} IS NULL
    OR column_name = 'priority' AND ${as_priority(value)} IS NULL
    OR column_name IN ('status', 'building') AND ${as_label(value)} IS NULL
    OR column_name = 'cost' AND ${as_cost(value)} IS NULL
    OR column_name = 'sla_hours' AND ${as_sla_hours(value)} IS NULL
WINDOW shown AS (PARTITION BY column_name ORDER BY occurrences DESC, value)
QUALIFY position <= 10
