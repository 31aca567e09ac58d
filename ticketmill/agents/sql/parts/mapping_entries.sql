-- The entries of the classifier's newest mapping in a table of proposals.
WITH newest AS (
    SELECT *, json_extract(if(json_valid(proposal), proposal, '{}'), '$.mappings[*]') AS listed
    FROM $1
    WHERE agent_name = 'semantic_classifier' AND proposal_type = 'category_mapping'
    ORDER BY created_at DESC NULLS LAST, proposal_id DESC
    LIMIT 1
),
entries AS (
    SELECT *, ${json_text(entry, raw)} AS raw, ${json_text(entry, canonical)} AS canonical
    FROM (SELECT *, unnest(listed) AS entry, generate_subscripts(listed, 1) AS nth FROM newest)
)
SELECT raw, canonical, proposal_id
FROM entries
WHERE raw IS NOT NULL
QUALIFY nth = max(nth) OVER (PARTITION BY raw)
