-- Replays and double-sends per UTC arrival day.
WITH msg AS (SELECT DISTINCT ON (seq) seq, received_at, line FROM log_lines),
rows_per_day AS (
    SELECT CAST(timezone('UTC', received_at) AS DATE) AS arrival_day, count(*) AS rows, count(DISTINCT seq) AS messages
    FROM log_lines GROUP BY ALL
), doubles AS (
    SELECT CAST(timezone('UTC', m.received_at) AS DATE) AS arrival_day, count(*) AS double_sends
    FROM msg m WHERE EXISTS (SELECT 1 FROM msg o WHERE o.line = m.line AND o.seq < m.seq)
    GROUP BY ALL
)
SELECT r.arrival_day, r.rows, r.messages, r.rows - r.messages AS replayed_rows,
       coalesce(d.double_sends, 0) AS double_sends
FROM rows_per_day r LEFT JOIN doubles d USING (arrival_day)
