-- Stored hits from 2026-02-20 00:00 to 2026-02-22 06:00 UTC.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history)
SELECT * FROM stored WHERE sstime >= 1771545600000 AND sstime < 1771740000000
