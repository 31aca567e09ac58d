-- A stripped text, unless it is a placeholder.
SELECT if(lower(typed) IN ('', 'unknown', '???'), NULL, typed)
FROM (SELECT ${stripped($1)} AS typed)
