SELECT
    call_id,
    position,
    coalesce(${json_text(item, raw)}, '') AS raw,
    ${json_text(item, canonical)} AS proposed,
    if(
        json_type(item, '$.confidence') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
        json_extract_string(item, '$.confidence'),
        '0'
    )::DOUBLE AS confidence,
    if(proposed <> '' AND confidence >= 0.5, proposed, NULL) AS canonical
FROM (
    SELECT call_id, unnest(items) AS item, generate_subscripts(items, 1)::INTEGER AS position
    FROM ${answered_calls}
    WHERE agent_name = 'semantic_classifier'
)
