SELECT
    left(created_at::VARCHAR, 7) AS created_month,
    count(*) AS monthly_volume,
    coalesce(sum(cents), 0) / 100 AS monthly_cost
FROM ${lenient}
WHERE created_at IS NOT NULL
GROUP BY created_month
