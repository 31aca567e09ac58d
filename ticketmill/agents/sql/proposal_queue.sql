SELECT
    agent_name,
    proposal_type,
    count(*) AS proposals,
    count(*) FILTER (status = 'PENDING') AS pending,
    min(created_at) FILTER (status = 'PENDING') AS oldest_pending,
    count(*) FILTER (status IN ('APPROVED', 'REJECTED')) AS decided,
    count(*) FILTER (status = 'APPROVED') / nullif(decided, 0) AS approval_rate,
    avg(epoch_us(reviewed_at) - epoch_us(created_at)) FILTER (status IN ('APPROVED', 'REJECTED'))
        / 3600e6 AS avg_hours_to_decision
FROM agent_proposals
GROUP BY agent_name, proposal_type
