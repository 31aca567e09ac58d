WITH tickets AS (
    SELECT
        coalesce(building, 'Unknown') AS building,
        created_at::DATE AS opens,
        if(resolved_at IS NULL, 'infinity', greatest(created_at, resolved_at))::DATE AS closes,
        DATE '2023-12-26' + 7 * unnest(range(79))::INTEGER AS week_start
    FROM ${silver}
    WHERE created_at IS NOT NULL
)
SELECT
    building,
    week_start,
    count(*) FILTER (opens BETWEEN week_start AND week_start + 6) AS opened,
    count(*) FILTER (closes BETWEEN week_start AND week_start + 6) AS closed,
    count(*) FILTER (opens <= week_start + 6 AND closes > week_start + 6) AS backlog
FROM tickets
GROUP BY building, week_start
