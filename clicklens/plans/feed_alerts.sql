-- Hours with far fewer or far more messages than usual.
WITH counts AS (
    SELECT date_trunc('hour', received_at) AS hour_start, count(DISTINCT seq) AS messages FROM log_lines GROUP BY 1
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM counts
), complete AS (
    SELECT hour_start, coalesce(messages, 0) AS messages FROM hours LEFT JOIN counts USING (hour_start)
), judged AS (
    SELECT n.hour_start, any_value(n.messages) AS messages, median(e.messages)::BIGINT AS usual
    FROM complete n JOIN complete e ON e.hour_start < n.hour_start AND e.hour_start >= n.hour_start - INTERVAL 7 DAY
                                   AND hour(e.hour_start) = hour(n.hour_start)
    WHERE n.hour_start >= (SELECT min(hour_start) + INTERVAL 7 DAY FROM counts)
    GROUP BY n.hour_start
)
SELECT hour_start, messages, usual, CASE WHEN 2 * messages < usual THEN 'low' ELSE 'high' END AS alert
FROM judged WHERE 2 * messages < usual OR messages > 2 * usual
