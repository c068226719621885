{landing}
, newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY property_id, report_date ORDER BY fetched_at DESC, file_path DESC) AS rn
        FROM docs WHERE valid AND report_date IS NOT NULL) WHERE rn = 1
), newest_raw AS (
    SELECT n.property_id,
           json_extract_string(e.r, '$.dimensionValues[0].value') AS date,
           json_extract_string(e.r, '$.dimensionValues[1].value') AS page_path,
           json_extract_string(e.r, '$.dimensionValues[2].value') AS source,
           json_extract_string(e.r, '$.dimensionValues[3].value') AS medium,
           CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 0 THEN json_extract_string(r, '$.metricValues[0].value') ELSE '0' END AS sessions, CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 1 THEN json_extract_string(r, '$.metricValues[1].value') ELSE '0' END AS total_users, CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 2 THEN json_extract_string(r, '$.metricValues[2].value') ELSE '0' END AS screen_page_views, CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 3 THEN json_extract_string(r, '$.metricValues[3].value') ELSE '0' END AS event_count,
           TIMESTAMPTZ '2024-01-31 06:00:00+00' AS processed_at
    FROM newest n JOIN elements e USING (file_path)
)
