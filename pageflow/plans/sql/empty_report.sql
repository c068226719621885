-- Flattening documents without report rows: no rows, the raw columns and types.
SELECT CAST(NULL AS VARCHAR) AS date, CAST(NULL AS VARCHAR) AS page_path, CAST(NULL AS VARCHAR) AS source,
       CAST(NULL AS VARCHAR) AS medium, CAST(NULL AS VARCHAR) AS sessions, CAST(NULL AS VARCHAR) AS total_users,
       CAST(NULL AS VARCHAR) AS screen_page_views, CAST(NULL AS VARCHAR) AS event_count,
       CAST(NULL AS TIMESTAMPTZ) AS processed_at
WHERE false
