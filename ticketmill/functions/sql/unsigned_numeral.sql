-- A stripped text without its sign, if it is a numeral that is not below zero.
SELECT CASE
    WHEN regexp_matches(written, '^-[0.]*[1-9]') THEN NULL
    WHEN regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN ltrim(written, '+-')
END
FROM (SELECT ${stripped($1)} AS written)
