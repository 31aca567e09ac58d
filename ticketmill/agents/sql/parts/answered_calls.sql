-- The calls, each with the list of items that its agent expects in the response.
SELECT *, json_extract(if(json_valid(response), response, '{}'), CASE agent_name
    WHEN 'semantic_classifier' THEN '$.mappings'
    WHEN 'data_quality' THEN '$.rules'
    WHEN 'gold_design' THEN '$.models'
END).json_extract('$[*]').ifnull([]) AS items
FROM model_calls
