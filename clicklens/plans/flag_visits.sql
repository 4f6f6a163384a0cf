-- First hit by (sstime, seq) per ssid and UTC day.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history)
SELECT seq, CASE WHEN NOT EXISTS (SELECT 1 FROM stored o WHERE o.ssid = h.ssid AND o.sstime // 86400000 = h.sstime // 86400000
       AND (o.sstime < h.sstime OR (o.sstime = h.sstime AND o.seq < h.seq))) THEN 1 ELSE 0 END AS vv
FROM stored h
