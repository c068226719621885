{landing}
SELECT file_path, row_index,
       json_extract_string(r, '$.dimensionValues[0].value') AS date,
       json_extract_string(r, '$.dimensionValues[1].value') AS page_path,
       json_extract_string(r, '$.dimensionValues[2].value') AS source,
       json_extract_string(r, '$.dimensionValues[3].value') AS medium
FROM elements
