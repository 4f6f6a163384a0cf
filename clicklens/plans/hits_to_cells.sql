-- Seven wide-column cells per stored hit, one per non-null column.
WITH stored AS (SELECT DISTINCT ON (seq) * FROM hit_history), keyed AS (
    SELECT *, CAST(sstime AS VARCHAR) || '_' || uvid || '_' || ssid || '_' || CAST(seq % 100 AS VARCHAR) AS row_key FROM stored
), cells AS (
    SELECT row_key, seq, unnest([
        {'q': 'url', 'v': url}, {'q': 'urlname', 'v': urlname}, {'q': 'uvId', 'v': uvid}, {'q': 'ssid', 'v': ssid},
        {'q': 'sscount', 'v': CAST(sscount AS VARCHAR)}, {'q': 'sstime', 'v': CAST(sstime AS VARCHAR)}, {'q': 'cip', 'v': cip}
    ]) AS c FROM keyed)
SELECT row_key, 'cf1' AS family, c.q AS qualifier, c.v AS value, seq AS version FROM cells WHERE c.v IS NOT NULL
