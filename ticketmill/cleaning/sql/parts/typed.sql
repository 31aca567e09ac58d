-- A table with its fields read as values, and with the measures and flags that follow from them.
SELECT
    *,
    lower(status) IN ('resolved', 'closed') AS is_resolved,
    (resolved_at < created_at) IS TRUE AS temporal_anomaly,
    round_even((epoch_us(resolved_at) - epoch_us(created_at)) / 1e6 / 3600 * 100, 0) AS elapsed,
    if(elapsed < 0, NULL, elapsed::BIGINT) AS hundredths,
    hundredths / 100 AS resolution_hours,
    resolution_hours > sla_hours AS is_sla_breached,
    cents / 100 AS cost,
    concat_ws(
        ',',
        if(category IS NULL, 'category_null_after_cleaning', NULL),
        if(priority IS NULL, 'priority_null_after_cleaning', NULL),
        if(cents IS NULL, 'cost_cleaned_to_null', NULL),
        if(sla_hours IS NULL, 'sla_cleaned_to_null', NULL),
        if(temporal_anomaly, 'temporal_anomaly', NULL)
    ) AS _cleaning_flags
FROM (
    SELECT * EXCLUDE (cost) REPLACE (
        ${as_timestamp(created_at)} AS created_at,
        ${as_timestamp(resolved_at)} AS resolved_at,
        ${as_category(category)} AS category,
        ${as_priority(priority)} AS priority,
        ${as_label(status)} AS status,
        ${as_label(building)} AS building,
        ${as_submitter(submitted_by)} AS submitted_by,
        ${as_sla_hours(sla_hours)} AS sla_hours
    ), cost AS cost_text, (${as_cost(cost)} * 100)::BIGINT AS cents
    FROM $1
)
