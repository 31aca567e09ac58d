-- A text read as the whole hours that an SLA allows.
SELECT TRY_CAST(if(whole >= 1 AND whole <> 999, whole, NULL) AS INTEGER)
FROM (SELECT trunc(TRY_CAST(${unsigned_numeral($1)} AS DOUBLE)) AS whole)
