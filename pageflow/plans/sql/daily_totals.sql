SELECT event_date, CAST(sum(sessions) AS BIGINT) AS total_sessions,
       CAST(sum(total_users) AS BIGINT) AS total_users, CAST(sum(screen_page_views) AS BIGINT) AS total_page_views
FROM warehouse_rows GROUP BY event_date
