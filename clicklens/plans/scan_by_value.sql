-- Stored hits from one shared client IP.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history)
SELECT * FROM stored WHERE cip = '100.64.12.7'
