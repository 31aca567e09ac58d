-- A text read as dollars and cents.
SELECT TRY_CAST(${unsigned_numeral(amount)} AS DECIMAL(12, 2))
FROM (SELECT ltrim(${stripped($1)}, '$') AS amount)
