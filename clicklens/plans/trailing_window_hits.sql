-- Stored hits of the five hours before 2026-02-20 14:00 UTC.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history)
SELECT * FROM stored WHERE sstime >= 1771596000000 - 18000000 AND sstime < 1771596000000
