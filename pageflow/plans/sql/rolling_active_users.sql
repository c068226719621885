WITH active AS (
    SELECT DISTINCT property_id, user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM hits
    WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2024-01-30'
), calendar AS (
    SELECT property_id, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT property_id FROM active),
         generate_series(DATE '2023-09-01', DATE '2024-01-30', INTERVAL 1 DAY) AS t(d)
)
SELECT c.property_id, c.day,
       count(DISTINCT a.user_id) FILTER (WHERE a.day = c.day) AS active_1d,
       count(DISTINCT a.user_id) FILTER (WHERE a.day > c.day - 7) AS active_7d,
       count(DISTINCT a.user_id) AS active_28d
FROM calendar c
LEFT JOIN active a ON a.property_id = c.property_id AND a.day <= c.day AND a.day > c.day - 28
GROUP BY c.property_id, c.day
