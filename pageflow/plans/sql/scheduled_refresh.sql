{newest_raw}
, typed AS (
    SELECT property_id,
        CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
             WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS event_date,
        page_path, source AS traffic_source, medium AS traffic_medium,
        CASE WHEN regexp_full_match(trim(sessions), '[+-]?[0-9]+') THEN TRY_CAST(trim(sessions) AS INTEGER) END AS sessions,
        CASE WHEN regexp_full_match(trim(total_users), '[+-]?[0-9]+') THEN TRY_CAST(trim(total_users) AS INTEGER) END AS total_users,
        CASE WHEN regexp_full_match(trim(screen_page_views), '[+-]?[0-9]+') THEN TRY_CAST(trim(screen_page_views) AS INTEGER) END AS screen_page_views,
        CASE WHEN regexp_full_match(trim(event_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(event_count) AS INTEGER) END AS event_count,
        processed_at
    FROM newest_raw
)
SELECT property_id, event_date, page_path, traffic_source, traffic_medium, sessions, total_users, screen_page_views, event_count,
       CASE WHEN sessions > 0 THEN sign(screen_page_views) * ((200 * abs(CAST(screen_page_views AS HUGEINT)) + sessions) // (2 * CAST(sessions AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS pages_per_session,
       CASE WHEN total_users > 0 THEN sign(sessions) * ((200 * abs(CAST(sessions AS HUGEINT)) + total_users) // (2 * CAST(total_users AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS sessions_per_user,
       CASE WHEN sessions > 0 THEN sign(event_count) * ((200 * abs(CAST(event_count AS HUGEINT)) + sessions) // (2 * CAST(sessions AS HUGEINT)))::DOUBLE / 100 ELSE 0.0 END AS events_per_session,
       processed_at, TIMESTAMPTZ '2024-01-31 06:00:00+00' AS updated_at
FROM typed
WHERE event_date IS NOT NULL AND page_path IS NOT NULL
  AND sessions >= 0 AND total_users >= 0 AND screen_page_views >= 0 AND event_count >= 0
  AND length(page_path) <= 500 AND coalesce(length(traffic_source), 0) <= 100 AND coalesce(length(traffic_medium), 0) <= 100
