{typed}
SELECT * FROM typed WHERE event_date IS NOT NULL AND page_path IS NOT NULL
