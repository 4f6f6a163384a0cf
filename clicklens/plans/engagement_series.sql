-- Five-hour engagement at every whole UTC hour whose window holds a hit.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), runs AS (
    SELECT DISTINCT (sstime - sstime % 3600000) + k * 3600000 AS t FROM stored, range(1, 6) r(k)
), win AS (
    SELECT r.t, s.ssid, s.urlname, s.sstime FROM runs r JOIN stored s
      ON s.sstime >= r.t - 18000000 AND s.sstime < r.t
), sess AS (
    SELECT t, ssid, count(*) AS hits,
           count(DISTINCT urlname) + max(CASE WHEN urlname IS NULL THEN 1 ELSE 0 END) AS depth,
           max(sstime) - min(sstime) AS duration_ms
    FROM win GROUP BY t, ssid)
SELECT make_timestamp(t * 1000) AS stime, count(*) AS sessions,
       count(*) FILTER (WHERE hits = 1)::DOUBLE / count(*) AS br,
       sum(duration_ms)::DOUBLE / count(*) AS avgtime,
       sum(depth)::DOUBLE / count(*) AS avgdeep
FROM sess GROUP BY t
