{landing}
SELECT file_path, row_index,
       CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 0 THEN json_extract_string(r, '$.metricValues[0].value') ELSE '0' END AS sessions,
       CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 1 THEN json_extract_string(r, '$.metricValues[1].value') ELSE '0' END AS total_users,
       CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 2 THEN json_extract_string(r, '$.metricValues[2].value') ELSE '0' END AS screen_page_views,
       CASE WHEN coalesce(json_array_length(r, '$.metricValues'), 0) > 3 THEN json_extract_string(r, '$.metricValues[3].value') ELSE '0' END AS event_count
FROM elements
