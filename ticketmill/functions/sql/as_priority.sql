-- A text read as one of the four priority levels.
SELECT CASE
    WHEN typed IN ('critical', 'crit', 'urgent!!!') THEN 'Critical'
    WHEN typed IN ('high', 'hi') THEN 'High'
    WHEN typed IN ('medium', 'med', 'normal') THEN 'Medium'
    WHEN typed IN ('low', 'lo') THEN 'Low'
END
FROM (SELECT lower(${stripped($1)}) AS typed)
