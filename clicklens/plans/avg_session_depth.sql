-- Mean distinct pages per session.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), sess AS (
    SELECT ssid, count(*) AS hits,
           count(DISTINCT urlname) + max(CASE WHEN urlname IS NULL THEN 1 ELSE 0 END) AS depth,
           min(sstime) AS first_ms, max(sstime) AS last_ms, max(sstime) - min(sstime) AS duration_ms
    FROM stored GROUP BY ssid)
SELECT CASE WHEN count(*) > 0 THEN sum(depth)::DOUBLE / count(*) END AS avgdeep FROM sess
