WITH totals AS (SELECT event_date, CAST(sum(sessions) AS BIGINT) AS total_sessions FROM warehouse_rows GROUP BY event_date)
SELECT t.event_date, t.total_sessions, p.total_sessions AS previous_sessions,
       t.total_sessions - p.total_sessions AS change
FROM totals t LEFT JOIN totals p ON p.event_date = t.event_date - 1
