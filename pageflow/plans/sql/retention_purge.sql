{typed_dates}
SELECT date, page_path, source, medium, sessions, total_users, screen_page_views, event_count, processed_at
FROM dated WHERE parsed IS NULL OR parsed >= DATE '2023-11-02'
