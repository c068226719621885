{day_sessions}
, report AS (
    SELECT property_id, day AS report_date, page_path, source, medium,
           count(DISTINCT (user_id, session_index)) AS sessions,
           count(DISTINCT user_id) AS total_users,
           count(*) FILTER (WHERE event_name = 'page_view') AS screen_page_views,
           count(*) AS event_count
    FROM session_hits WHERE day = DATE '2024-01-30'
    GROUP BY ALL
)
SELECT property_id, report_date, page_path, source, medium, sessions, total_users, screen_page_views, event_count
FROM (SELECT *, row_number() OVER (PARTITION BY property_id ORDER BY sessions DESC,
        page_path ASC NULLS FIRST, source ASC NULLS FIRST, medium ASC NULLS FIRST) AS rn FROM report)
WHERE rn <= 10000
