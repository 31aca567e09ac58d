WITH spellings AS (
    SELECT lower(${stripped(submitted_by)}) AS spelling, count(*) AS uses
    FROM ${bronze}
    GROUP BY ALL
),
parts AS (
    SELECT
        *,
        regexp_full_match(split_part(spelling, ' ', 1), '\pL\.') AS is_short,
        left(spelling, 1) AS initial,
        substr(spelling, strpos(spelling, ' ') + 1) AS rest
    FROM spellings
    WHERE contains(spelling, ' ')
)
SELECT
    brief.spelling AS short_name,
    brief.uses AS records,
    count(whole.spelling) AS candidates,
    first(whole.spelling ORDER BY whole.uses DESC, whole.spelling) AS best_match,
    max(whole.uses) / sum(whole.uses) AS match_share
FROM parts AS brief
LEFT JOIN (SELECT * FROM parts WHERE NOT is_short) AS whole USING (initial, rest)
WHERE brief.is_short AND brief.spelling NOT IN (SELECT spelling FROM submitter_aliases)
GROUP BY brief.spelling, brief.uses
