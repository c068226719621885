SELECT file_path,
       CAST(nullif(regexp_extract(file_path, '(^|/)property_id=([0-9]+)(/|$)', 2), '') AS BIGINT) AS path_property_id,
       report_date, fetched_at,
       CASE WHEN report_date IS NOT NULL AND fetched_at IS NOT NULL
            THEN 'ga4_events_' || strftime(report_date, '%Y-%m-%d') || '_' || strftime(fetched_at AT TIME ZONE 'UTC', '%Y%m%d_%H%M%S') || '.json' END AS rebuilt_name
FROM (
    SELECT file_path,
        CAST(try_strptime(regexp_extract(file_path, '(^|/)ga4_events_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{8}_[0-9]{6})\.json$', 2), '%Y-%m-%d') AS DATE) AS report_date,
        try_strptime(regexp_extract(file_path, '(^|/)ga4_events_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{8}_[0-9]{6})\.json$', 3) || '+0000', '%Y%m%d_%H%M%S%z') AS fetched_at
    FROM report_files)
