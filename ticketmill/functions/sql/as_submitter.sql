-- A text read as a person's name.
SELECT CASE WHEN lower(typed) NOT IN ('', 'test', 'admin', 'system') THEN coalesce(
    (SELECT min(full_name) FROM submitter_aliases WHERE spelling = lower(typed)),
    array_to_string([upper(run[1]) || lower(run[2:]) FOR run IN runs], '')
) END
FROM (
    SELECT
        ${stripped($1)} AS typed,
        regexp_extract_all(typed, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+') AS runs
)
