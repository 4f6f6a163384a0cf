-- Rows of each table that tell of two given visitors, and all others.
WITH ids AS (
    SELECT ['07316640092551830004', '10000006573443432747'] AS ids
), traces AS (
    SELECT 'log_lines' AS table_name, coalesce(list_contains(ids, msg_key), false) OR coalesce(list_has_any(string_split(line, '|'), ids), false) AS erase
    FROM log_lines, ids
    UNION ALL
    SELECT 'topic_records', coalesce(list_contains(ids, key::VARCHAR), false) OR coalesce(list_has_any(string_split(value::VARCHAR, '|'), ids), false)
    FROM topic_records, ids
    UNION ALL
    SELECT 'hit_history', coalesce(list_contains(ids, uvid), false) FROM hit_history, ids
    UNION ALL
    SELECT 'hit_cells', contains(row_key, '_' || ids[1] || '_') OR contains(row_key, '_' || ids[2] || '_')
           OR row_key IN (SELECT row_key FROM hit_cells, ids WHERE qualifier = 'uvId' AND list_contains(ids, value))
    FROM hit_cells, ids
)
SELECT table_name, count(*) FILTER (erase) AS erased, count(*) FILTER (NOT erase) AS kept FROM traces GROUP BY table_name
