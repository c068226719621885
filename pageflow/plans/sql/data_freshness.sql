{landing}
SELECT p.property_id, l.last_report_date, l.last_fetched_at,
       CAST(DATE '2024-01-31' - l.last_report_date AS INTEGER) AS days_behind
FROM properties p LEFT JOIN (
    SELECT property_id, max(report_date) AS last_report_date, max(fetched_at) AS last_fetched_at
    FROM docs WHERE valid GROUP BY property_id) l USING (property_id)
