-- Legacy row keys written by more than one hit.
WITH per_cell AS (
    SELECT row_key, family, qualifier, count(*) AS n, count(DISTINCT version) AS nv
    FROM hit_cells GROUP BY ALL)
SELECT p.row_key, (SELECT count(DISTINCT version) FROM hit_cells c WHERE c.row_key = p.row_key) AS versions,
       sum(n - 1) AS hidden_cells
FROM per_cell p GROUP BY p.row_key HAVING max(nv) > 1
