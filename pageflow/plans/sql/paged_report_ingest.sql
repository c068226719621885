WITH answers AS (
    SELECT * EXCLUDE body, CASE WHEN json_type(object) = 'OBJECT' THEN object END AS body, coalesce(json_type(object) = 'OBJECT', false) AS usable
    FROM (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS object FROM report_responses)
), elements AS (
    SELECT property_id, report_date, run_at, received_at, response_id, row_offset + i AS row_number,
           json_extract(body, '$.rows[' || i || ']') AS r
    FROM (SELECT *, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS i
          FROM answers WHERE usable AND json_type(body, '$.rows') = 'ARRAY')
), report AS (
    SELECT * FROM elements
    QUALIFY row_number() OVER (PARTITION BY property_id, report_date, run_at, elements.row_number
                               ORDER BY received_at DESC, response_id DESC) = 1
), runs AS (
    SELECT property_id, report_date, run_at, max(coalesce(CAST(json_extract(body, '$.rowCount') AS BIGINT), 0)) AS total
    FROM answers WHERE usable GROUP BY ALL
), complete AS (
    SELECT property_id, report_date, max(run_at) AS run_at
    FROM runs LEFT JOIN (SELECT property_id, report_date, run_at, count(*) AS held FROM report GROUP BY ALL)
        USING (property_id, report_date, run_at)
    WHERE coalesce(held, 0) = total GROUP BY ALL
)
SELECT property_id, report_date, row_number,
       json_extract_string(r, '$.dimensionValues[0].value') AS date,
       json_extract_string(r, '$.dimensionValues[1].value') AS page_path,
       json_extract_string(r, '$.dimensionValues[2].value') AS source,
       json_extract_string(r, '$.dimensionValues[3].value') AS medium,
       CASE WHEN json_array_length(r, '$.metricValues') > 0 THEN json_extract_string(r, '$.metricValues[0].value') ELSE '0' END AS sessions,
       CASE WHEN json_array_length(r, '$.metricValues') > 1 THEN json_extract_string(r, '$.metricValues[1].value') ELSE '0' END AS total_users,
       CASE WHEN json_array_length(r, '$.metricValues') > 2 THEN json_extract_string(r, '$.metricValues[2].value') ELSE '0' END AS screen_page_views,
       CASE WHEN json_array_length(r, '$.metricValues') > 3 THEN json_extract_string(r, '$.metricValues[3].value') ELSE '0' END AS event_count
FROM report JOIN complete USING (property_id, report_date, run_at)
