WITH sums AS (
    SELECT event_date,
           CAST(sum(sessions) AS BIGINT) AS sessions, CAST(sum(total_users) AS BIGINT) AS total_users,
           CAST(sum(screen_page_views) AS BIGINT) AS screen_page_views, CAST(sum(event_count) AS BIGINT) AS event_count
    FROM warehouse_rows
    WHERE event_date IS NOT NULL AND page_path IS NOT NULL
      AND sessions >= 0 AND total_users >= 0 AND screen_page_views >= 0 AND event_count >= 0
    GROUP BY ALL
)
SELECT *, CASE WHEN sessions > 0 THEN sign(screen_page_views) * ((200 * abs(CAST(screen_page_views AS HUGEINT)) + sessions) // (2 * CAST(sessions AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS pages_per_session,
          CASE WHEN total_users > 0 THEN sign(sessions) * ((200 * abs(CAST(sessions AS HUGEINT)) + total_users) // (2 * CAST(total_users AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS sessions_per_user,
          CASE WHEN sessions > 0 THEN sign(event_count) * ((200 * abs(CAST(event_count AS HUGEINT)) + sessions) // (2 * CAST(sessions AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS events_per_session
FROM sums
