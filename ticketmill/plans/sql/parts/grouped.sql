-- A table of tickets with the keys that the gold tables group by.
SELECT * REPLACE (
    coalesce(category, 'Unknown') AS category,
    coalesce(building, 'Unknown') AS building,
    coalesce(priority, 'Unknown') AS priority
), ${tuesday(created_at)} AS week_start
FROM $1
