-- One hit per legacy row key from its newest cells.
WITH latest AS (
    SELECT row_key, qualifier, arg_max(value, version) AS value, max(version) AS version
    FROM hit_cells WHERE family = 'cf1' GROUP BY row_key, qualifier
), wide AS (
    SELECT row_key,
           max(value) FILTER (WHERE qualifier = 'url') AS url,
           max(value) FILTER (WHERE qualifier = 'urlname') AS urlname,
           max(value) FILTER (WHERE qualifier = 'uvId') AS uvid,
           max(value) FILTER (WHERE qualifier = 'ssid') AS ssid,
           max(value) FILTER (WHERE qualifier = 'sscount') AS sscount_text,
           max(value) FILTER (WHERE qualifier = 'sstime') AS sstime_text,
           max(version) AS written_ms
    , max(value) FILTER (WHERE qualifier = 'cip') AS cip
    FROM latest GROUP BY row_key
), hits AS (
    SELECT row_key, url, urlname, uvid, ssid,
           CASE WHEN regexp_full_match(sscount_text, '[+-]?[0-9]+') AND sscount_text IS DISTINCT FROM sstime_text
                THEN TRY_CAST(sscount_text AS INTEGER) END AS sscount,
           CASE WHEN regexp_full_match(sstime_text, '[+-]?[0-9]+') THEN TRY_CAST(sstime_text AS BIGINT) END AS sstime,
           cip, written_ms
    FROM wide)
SELECT * FROM hits
