{landing}
SELECT property_id, count(*) AS files, CAST(sum(octet_length(encode(body))) AS BIGINT) AS bytes,
       min(report_date) AS first_report_date, max(report_date) AS last_report_date
FROM docs GROUP BY property_id
