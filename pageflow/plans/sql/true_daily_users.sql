SELECT property_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       count(DISTINCT user_id) AS users, count(DISTINCT hit_id) AS hits,
       count(DISTINCT user_id) FILTER (WHERE event_name = 'page_view') AS page_view_users
FROM hits GROUP BY ALL
