WITH dated AS (SELECT *, ${tuesday(created_at)} AS week FROM ${silver}),
weeks AS (
    SELECT week, max(day) AS replayed_on
    FROM (SELECT DISTINCT week FROM dated)
    LEFT JOIN unnest(['2025-06-29', '2025-06-30', '2025-07-01']::DATE[]) AS replays(day)
        ON week <= day AND week + 6 >= day - 7
    GROUP BY week
),
counted AS (
    SELECT * FROM dated JOIN weeks USING (week)
    WHERE delivered_at::DATE <= coalesce(replayed_on, DATE '2025-06-28')
)
SELECT * EXCLUDE (week) FROM ${trend_table(counted)} JOIN weeks ON week = week_start
