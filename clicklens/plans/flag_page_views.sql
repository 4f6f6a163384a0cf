-- Every stored hit is one page view.
SELECT DISTINCT seq, 1 AS pv FROM hit_history
