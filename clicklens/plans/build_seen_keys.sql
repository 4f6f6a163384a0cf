-- First-seen state of the store.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), k AS (
    SELECT 'uv' AS kind, uvid AS key, sstime - sstime % 86400000 AS period_start, sstime, seq FROM stored
    UNION ALL SELECT 'vv', ssid, sstime - sstime % 86400000, sstime, seq FROM stored
    UNION ALL SELECT 'newcust', uvid, NULL, sstime, seq FROM stored
    UNION ALL SELECT 'newip', cip, NULL, sstime, seq FROM stored)
SELECT kind, key, period_start, min(sstime) AS first_sstime, min(seq) AS first_seq, count(*) AS hits
FROM k WHERE key IS NOT NULL GROUP BY ALL
