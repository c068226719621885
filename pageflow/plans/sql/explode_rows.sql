{landing}
SELECT file_path, row_index,
       CAST(coalesce(json_array_length(r, '$.dimensionValues'), 0) AS INTEGER) AS n_dimensions,
       CAST(coalesce(json_array_length(r, '$.metricValues'), 0) AS INTEGER) AS n_metrics
FROM elements
