-- First hit by (sstime, seq) per uvid.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history)
SELECT seq, CASE WHEN NOT EXISTS (SELECT 1 FROM stored o WHERE o.uvid = h.uvid 
       AND (o.sstime < h.sstime OR (o.sstime = h.sstime AND o.seq < h.seq))) THEN 1 ELSE 0 END AS newcust
FROM stored h
