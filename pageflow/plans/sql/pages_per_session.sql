SELECT event_date, page_path, traffic_source, traffic_medium, sessions, screen_page_views,
       CASE WHEN sessions > 0 THEN sign(screen_page_views) * ((200 * abs(CAST(screen_page_views AS HUGEINT)) + sessions) // (2 * CAST(sessions AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS pages_per_session
FROM warehouse_rows
