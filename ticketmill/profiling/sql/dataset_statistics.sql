SELECT
    count(*) AS total_tickets,
    count(DISTINCT category) AS unique_categories,
    count(DISTINCT building) AS unique_buildings,
    count(DISTINCT assigned_to) AS unique_vendors,
    count(DISTINCT submitted_by) AS unique_submitters,
    sum(cents) / 100 / count(cents) AS avg_cost,
    sum(hundredths) / 100 / count(hundredths) AS avg_resolution_hours,
    min(created_at) AS earliest_ticket,
    max(created_at) AS latest_ticket
FROM ${silver}
