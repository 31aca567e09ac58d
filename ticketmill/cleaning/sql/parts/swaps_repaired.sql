-- A table with the descriptions moved out of its categories.
SELECT * REPLACE (
    if(swapped, NULL, category) AS category,
    if(swapped AND (length(description) >= 20) IS NOT TRUE, category, description) AS description
)
FROM (SELECT *, (length(category) > 50) IS TRUE AS swapped FROM $1)
