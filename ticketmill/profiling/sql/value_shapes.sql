SELECT
    column_name,
    value.regexp_replace('[0-9]', '9', 'g').regexp_replace('[A-Za-z]+', 'A', 'g') AS shape,
    count(*) AS occurrences,
    count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
    min(value) AS example
FROM ${bronze_cells}
WHERE column_name IN ('ticket_id', 'created_at', 'resolved_at', 'cost', 'sla_hours')
    AND value IS NOT NULL
GROUP BY column_name, shape
