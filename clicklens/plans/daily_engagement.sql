-- Engagement per UTC day, sessions split at midnight.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), sess AS (
    SELECT (DATE '1970-01-01' + CAST(floor(sstime / 86400000.0) AS INTEGER)) AS day, ssid, count(*) AS hits,
           count(DISTINCT urlname) + max(CASE WHEN urlname IS NULL THEN 1 ELSE 0 END) AS depth,
           max(sstime) - min(sstime) AS duration_ms
    FROM stored GROUP BY ALL)
SELECT day, count(*) AS sessions,
       count(*) FILTER (WHERE hits = 1)::DOUBLE / count(*) AS br,
       sum(duration_ms)::DOUBLE / count(*) AS avgtime,
       sum(depth)::DOUBLE / count(*) AS avgdeep
FROM sess GROUP BY day
