WITH latest AS (
    SELECT * FROM proposal_reviews
    WHERE decision IN ('APPROVED', 'REJECTED')
    QUALIFY row_number() OVER (PARTITION BY proposal_id ORDER BY (reviewed_at, review_id) DESC) = 1
)
SELECT
    stored.proposal_id,
    agent_name,
    proposal_type,
    coalesce(decision, status) AS status,
    coalesce(latest.reviewed_at, stored.reviewed_at) AS reviewed_at,
    if(review_id IS NULL, stored.reviewer_notes, latest.reviewer_notes) AS reviewer_notes,
    review_id AS applied_review_id
FROM agent_proposals AS stored
LEFT JOIN latest ON latest.proposal_id = stored.proposal_id
    AND (stored.reviewed_at IS NULL OR stored.reviewed_at < latest.reviewed_at)
