SELECT event_date, page_path, sessions, total_users FROM warehouse_rows WHERE event_date >= DATE '2024-01-01'
