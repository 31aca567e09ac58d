WITH silver AS ${silver},
costed AS (SELECT * FROM ${grouped(silver)} WHERE cents IS NOT NULL),
quartiles AS (
    SELECT
        category,
        list(cents ORDER BY cents)[ceil(count(*) / 4)::BIGINT] AS low,
        list(cents ORDER BY cents)[ceil(3 * count(*) / 4)::BIGINT] AS high,
        high + 3 * (high - low) AS most
    FROM costed
    GROUP BY category
)
SELECT
    _bronze_row_hash, ticket_id, category, cost,
    low / 100 AS q1, high / 100 AS q3, most / 100 AS fence
FROM costed JOIN quartiles USING (category)
WHERE cents > most
