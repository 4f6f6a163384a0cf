-- Every message once, with its UTC arrival day.
SELECT DISTINCT ON (seq) seq, received_at, line, CAST(timezone('UTC', received_at) AS DATE) AS arrival_day FROM log_lines
