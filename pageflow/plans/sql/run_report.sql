{sessions}
SELECT property_id, day AS date, page_path, source, medium,
       count(DISTINCT (user_id, session_index)) AS sessions,
       count(DISTINCT user_id) AS total_users,
       count(*) FILTER (WHERE event_name = 'page_view') AS screen_page_views,
       count(*) AS event_count
FROM session_hits
GROUP BY ALL
