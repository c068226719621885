SELECT event_date, page_path, traffic_source, traffic_medium, sessions, total_users,
       CASE WHEN total_users > 0 THEN sign(sessions) * ((200 * abs(CAST(sessions AS HUGEINT)) + total_users) // (2 * CAST(total_users AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS sessions_per_user
FROM warehouse_rows
