SELECT
    column_name,
    value,
    count(*) AS tickets,
    row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value)::INTEGER AS position
FROM (SELECT category, priority FROM ${lenient})
UNPIVOT (value FOR column_name IN (category, priority))
GROUP BY column_name, value
