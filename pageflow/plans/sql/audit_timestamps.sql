SELECT event_date, page_path, traffic_source, traffic_medium, processed_at,
       TIMESTAMPTZ '2024-01-31 06:00:00+00' AS updated_at
FROM warehouse_rows
WHERE event_date IS NOT NULL AND page_path IS NOT NULL
  AND sessions >= 0 AND total_users >= 0 AND screen_page_views >= 0 AND event_count >= 0
