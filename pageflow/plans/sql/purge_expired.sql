{landing}
, dated AS (
    SELECT 'landing' AS zone, report_date FROM docs WHERE report_date < DATE '2024-01-01'
    UNION ALL
    SELECT 'raw', day FROM (
        SELECT CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE)
                    WHEN regexp_full_match(date, '[0-9]{8}') THEN CAST(try_strptime(date, '%Y%m%d') AS DATE) END AS day
        FROM raw_rows) WHERE day < DATE '2023-11-02'
)
SELECT zone, report_date, count(*) AS removed FROM dated GROUP BY ALL
