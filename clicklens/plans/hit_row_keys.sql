-- Time-first row key of every stored hit.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history)
SELECT seq, CAST(sstime AS VARCHAR) || '_' || uvid || '_' || ssid || '_' || CAST(seq % 100 AS VARCHAR) AS row_key FROM stored
