SELECT file_path, CAST(octet_length(encode(body)) AS BIGINT) AS bytes, true AS same_text FROM report_files
