-- Distinct sessions in the store.
SELECT count(DISTINCT ssid) AS sessions FROM hit_history
