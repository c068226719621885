SELECT event_date, page_path, traffic_source, traffic_medium, sessions, event_count,
       CASE WHEN sessions > 0 THEN sign(event_count) * ((200 * abs(CAST(event_count AS HUGEINT)) + sessions) // (2 * CAST(sessions AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS events_per_session
FROM warehouse_rows
