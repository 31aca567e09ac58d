SELECT category AS raw, count(*) AS bronze_rows
FROM ${bronze}
WHERE category IS NOT NULL
GROUP BY category
