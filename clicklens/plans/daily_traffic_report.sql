-- Counter sink totals per UTC day.
SELECT CAST(timezone('UTC', date) AS DATE) AS day, sum(pv) AS pv, sum(uv) AS uv, sum(vv) AS vv,
       sum(newip) AS newip, sum(newcust) AS newcust
FROM traffic_rows GROUP BY ALL
