{landing}
SELECT property_id, report_date, file_path, fetched_at, CAST(valid_fetches AS INTEGER) AS valid_fetches FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id, report_date ORDER BY fetched_at DESC, file_path DESC) AS rn,
              count(*) OVER (PARTITION BY property_id, report_date) AS valid_fetches
    FROM docs WHERE valid AND report_date IS NOT NULL
) WHERE rn = 1
