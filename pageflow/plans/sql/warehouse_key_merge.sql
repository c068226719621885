{incoming}
SELECT * FROM (SELECT * FROM incoming UNION ALL SELECT * FROM warehouse_rows)
QUALIFY row_number() OVER (
    PARTITION BY event_date, page_path, traffic_source, traffic_medium
    ORDER BY processed_at DESC NULLS LAST, sessions DESC NULLS LAST, total_users DESC NULLS LAST,
             screen_page_views DESC NULLS LAST, event_count DESC NULLS LAST) = 1
