WITH ruled AS (
    SELECT
        coalesce(true_category, 'None') AS true_category,
        coalesce(${as_category(raw_value)}, 'None') AS rule_category,
        raw_value
    FROM category_labels
)
SELECT
    true_category,
    rule_category,
    sum(uses)::BIGINT AS labels,
    sum(uses) / sum(sum(uses)) OVER (PARTITION BY true_category) AS share_of_true,
    sum(uses) / sum(sum(uses)) OVER (PARTITION BY rule_category) AS share_of_rule,
    first(raw_value ORDER BY uses DESC, raw_value) AS example
FROM (SELECT *, count(*) AS uses FROM ruled GROUP BY ALL)
GROUP BY true_category, rule_category
