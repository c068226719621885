{typed}
SELECT * FROM (
    SELECT event_date, page_path, traffic_source, traffic_medium, processed_at,
           CAST(length(page_path) AS INTEGER) AS page_path_length,
           list_filter([
               CASE WHEN length(page_path) > 500 THEN 'page_path' END,
               CASE WHEN length(traffic_source) > 100 THEN 'traffic_source' END,
               CASE WHEN length(traffic_medium) > 100 THEN 'traffic_medium' END
           ], lambda x: x IS NOT NULL) AS violated
    FROM typed WHERE event_date IS NOT NULL AND page_path IS NOT NULL
) WHERE len(violated) > 0
