-- Which of the three loads brings a record.
CASE WHEN delivered_at < '2025-01-01' THEN 1 WHEN delivered_at < '2025-06-25' THEN 2 ELSE 3 END
