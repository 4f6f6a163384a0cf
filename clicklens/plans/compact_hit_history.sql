-- The store without repeated rows.
SELECT DISTINCT ON (seq) * FROM hit_history
