{typed}
SELECT column_name, failures, failures = 0 AS passed FROM (
    SELECT 'event_date' AS column_name, CAST(count(*) FILTER (WHERE event_date IS NULL) AS BIGINT) AS failures, 1 AS o FROM typed
    UNION ALL SELECT 'page_path', count(*) FILTER (WHERE page_path IS NULL), 2 FROM typed
    UNION ALL SELECT 'sessions', count(*) FILTER (WHERE sessions IS NULL), 3 FROM typed
    UNION ALL SELECT 'total_users', count(*) FILTER (WHERE total_users IS NULL), 4 FROM typed
    UNION ALL SELECT 'screen_page_views', count(*) FILTER (WHERE screen_page_views IS NULL), 5 FROM typed
    UNION ALL SELECT 'event_count', count(*) FILTER (WHERE event_count IS NULL), 6 FROM typed
) ORDER BY o
