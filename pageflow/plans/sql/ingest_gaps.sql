{landing}
, dates AS (
    SELECT property_id, CAST(d AS DATE) AS day
    FROM properties, generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) g(d)
    WHERE CAST(d AS DATE) >= CAST(created_at AT TIME ZONE 'UTC' AS DATE)
), uncovered AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY property_id ORDER BY day) AS INTEGER) AS stretch,
           (SELECT count(*) FROM docs f WHERE f.property_id = d.property_id AND f.report_date = d.day) AS failed
    FROM dates d
    WHERE NOT EXISTS (SELECT 1 FROM docs f WHERE f.valid AND f.property_id = d.property_id AND f.report_date = d.day)
)
SELECT property_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(failed) AS BIGINT) AS failed_files
FROM uncovered GROUP BY property_id, stretch
