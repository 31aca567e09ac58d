WITH standing AS (SELECT * FROM agent_proposals WHERE status IN ('APPROVED', 'PENDING'))
SELECT * FROM ${mapping_entries(standing)}
