WITH approved AS (SELECT * FROM agent_proposals WHERE status = 'APPROVED')
SELECT
    _bronze_row_hash,
    ticket_id,
    raw_category,
    category AS rule_category,
    coalesce(canonical, category) AS category,
    if(canonical IS NULL, 'rule', 'mapping') AS category_source
FROM ${silver}
LEFT JOIN ${mapping_entries(approved)} ON raw = raw_category AND canonical IN (
    'HVAC', 'Electrical', 'Plumbing', 'Fire Safety', 'Elevator', 'Security', 'Cleaning',
    'IT/Network', 'Pest Control', 'General'
)
