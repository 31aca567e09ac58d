SELECT
    load_date,
    count(*) AS records,
    count(*) - count(days) AS undated,
    count(*) FILTER (days < 0) AS future_dated,
    count(*) FILTER (days > 7) AS late,
    median(days) AS median_lag_days,
    max(days)::INTEGER AS max_lag_days
FROM (
    SELECT delivered_at::DATE AS load_date, load_date - ${as_timestamp(created_at)}::DATE AS days
    FROM ${bronze}
)
GROUP BY load_date
