-- Engagement over the five hours before 2026-02-20 14:00 UTC.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), sess AS (
    SELECT ssid, count(*) AS hits,
           count(DISTINCT urlname) + max(CASE WHEN urlname IS NULL THEN 1 ELSE 0 END) AS depth,
           max(sstime) - min(sstime) AS duration_ms
    FROM stored WHERE sstime >= 1771596000000 - 18000000 AND sstime < 1771596000000 GROUP BY ssid)
SELECT make_timestamp(1771596000000 * 1000) AS stime, count(*) AS sessions,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE hits = 1)::DOUBLE / count(*) END AS br,
       CASE WHEN count(*) > 0 THEN sum(duration_ms)::DOUBLE / count(*) END AS avgtime,
       CASE WHEN count(*) > 0 THEN sum(depth)::DOUBLE / count(*) END AS avgdeep
FROM sess
