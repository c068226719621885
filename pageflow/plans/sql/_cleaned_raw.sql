{typed}
, incoming AS (
    SELECT * FROM typed
    WHERE event_date IS NOT NULL AND page_path IS NOT NULL
      AND coalesce(length(page_path), 0) <= 500 AND coalesce(length(traffic_source), 0) <= 100
      AND coalesce(length(traffic_medium), 0) <= 100
)
