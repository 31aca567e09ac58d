WITH counted AS (
    SELECT
        column_name, value, count(*) AS occurrences, min(arrival) AS first_seen,
        if(count(*) OVER (PARTITION BY column_name) <= 30, 'top', 'example') AS kind
    FROM ${bronze_cells}
    WHERE value IS NOT NULL
    GROUP BY column_name, value
)
SELECT column_name, row_number() OVER shown::INTEGER AS position, kind, value, occurrences
FROM counted
WINDOW shown AS (
    PARTITION BY column_name ORDER BY if(kind = 'top', -occurrences, first_seen), value
)
QUALIFY position <= if(kind = 'top', 15, 10)
