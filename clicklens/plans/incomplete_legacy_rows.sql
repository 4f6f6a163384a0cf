-- Legacy row keys lacking some of the seven cells.
WITH keys AS (SELECT DISTINCT row_key FROM hit_cells),
expected AS (SELECT unnest(['cip', 'sscount', 'ssid', 'sstime', 'url', 'urlname', 'uvId']) AS qualifier),
gaps AS (
    SELECT k.row_key, e.qualifier FROM keys k, expected e
    WHERE NOT EXISTS (SELECT 1 FROM hit_cells c WHERE c.row_key = k.row_key AND c.family = 'cf1' AND c.qualifier = e.qualifier))
SELECT row_key, list_sort(list(qualifier)) AS missing FROM gaps GROUP BY row_key
