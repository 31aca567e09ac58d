-- A table with its free-text fields repaired.
SELECT * REPLACE (
    ${repaired(description)} AS description,
    ${repaired(resolution_notes)} AS resolution_notes,
    ${repaired(category)} AS category
), category AS raw_category
FROM $1
