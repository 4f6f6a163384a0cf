-- Per-hit counters, first by (sstime, seq), daily UTC reset, as NOT EXISTS.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), h AS (SELECT *, sstime // 86400000 AS d FROM stored)
SELECT seq, make_timestamp(sstime * 1000) AS date, 1 AS pv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.uvid = h.uvid AND o.d = h.d AND (o.sstime < h.sstime OR (o.sstime = h.sstime AND o.seq < h.seq))) THEN 1 ELSE 0 END AS uv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.ssid = h.ssid AND o.d = h.d AND (o.sstime < h.sstime OR (o.sstime = h.sstime AND o.seq < h.seq))) THEN 1 ELSE 0 END AS vv,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.cip = h.cip AND (o.sstime < h.sstime OR (o.sstime = h.sstime AND o.seq < h.seq))) THEN 1 ELSE 0 END AS newip,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h o WHERE o.uvid = h.uvid AND (o.sstime < h.sstime OR (o.sstime = h.sstime AND o.seq < h.seq))) THEN 1 ELSE 0 END AS newcust
FROM h
