{landing}
, v AS (
    SELECT *, coalesce(json_array_length(body, '$.rows'), 0) AS n_rows,
        row_number() OVER (PARTITION BY property_id, report_date ORDER BY fetched_at ASC, file_path DESC) AS first_no,
        row_number() OVER (PARTITION BY property_id, report_date ORDER BY fetched_at DESC, file_path DESC) AS last_no
    FROM docs WHERE valid
)
SELECT d.property_id, d.report_date, CAST(count(*) AS INTEGER) AS fetches,
       CAST(count(*) FILTER (WHERE d.valid) AS INTEGER) AS valid_fetches,
       min(d.fetched_at) AS first_fetched_at, max(d.fetched_at) AS last_fetched_at,
       CAST(max(f.n_rows) AS INTEGER) AS first_rows, CAST(max(l.n_rows) AS INTEGER) AS last_rows
FROM docs d
LEFT JOIN v f ON f.file_path = d.file_path AND f.first_no = 1
LEFT JOIN v l ON l.file_path = d.file_path AND l.last_no = 1
WHERE d.report_date IS NOT NULL
GROUP BY d.property_id, d.report_date HAVING count(*) >= 2
