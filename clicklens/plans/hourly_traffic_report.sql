-- Counter sink totals per UTC hour.
SELECT date_trunc('hour', timezone('UTC', date)) AS hour_start, sum(pv) AS pv, sum(uv) AS uv, sum(vv) AS vv,
       sum(newip) AS newip, sum(newcust) AS newcust
FROM traffic_rows GROUP BY ALL
