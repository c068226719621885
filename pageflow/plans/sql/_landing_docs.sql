-- Shared prefix: landing files with name parts and validity of the body.
WITH docs AS (
    SELECT file_path, property_id, body,
        CAST(try_strptime(regexp_extract(file_path, '(^|/)ga4_events_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{8}_[0-9]{6})\.json$', 2), '%Y-%m-%d') AS DATE) AS report_date,
        try_strptime(regexp_extract(file_path, '(^|/)ga4_events_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{8}_[0-9]{6})\.json$', 3) || '+0000', '%Y%m%d_%H%M%S%z') AS fetched_at,
        coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS valid
    FROM report_files
), elements AS (
    SELECT file_path, CAST(i AS INTEGER) AS row_index, json_extract(body, '$.rows[' || i || ']') AS r
    FROM (SELECT file_path, body, unnest(range(CAST(json_array_length(body, '$.rows') AS BIGINT))) AS i
          FROM docs WHERE valid AND json_type(body, '$.rows') = 'ARRAY')
)
