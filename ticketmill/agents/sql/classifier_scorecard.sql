WITH truth AS (
    SELECT * FROM category_labels QUALIFY label_id = max(label_id) OVER (PARTITION BY raw_value)
)
SELECT
    coalesce(model, 'unknown') AS model,
    count(*) AS answers,
    count(label_id) AS scored,
    count(label_id) FILTER (canonical IS NOT DISTINCT FROM true_category) AS correct,
    count(true_category) FILTER (canonical IS NULL) AS abstained,
    scored - correct - abstained AS wrong,
    correct / nullif(scored, 0) AS accuracy
FROM ${confidence_gate} JOIN model_calls USING (call_id) LEFT JOIN truth ON raw_value = raw
GROUP BY coalesce(model, 'unknown')
