{sessions}
, calendar AS (
    SELECT property_id, CAST(d AS DATE) AS day
    FROM (SELECT DISTINCT property_id FROM hits), generate_series(TIMESTAMP '2023-09-01', TIMESTAMP '2024-01-30', INTERVAL 1 DAY) g(d)
), daily AS (
    SELECT c.property_id, c.day, count(h.hit_id) AS hits
    FROM calendar c LEFT JOIN session_hits h ON h.property_id = c.property_id AND h.day = c.day GROUP BY ALL
), compared AS (
    SELECT *, sum(hits) OVER (PARTITION BY property_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) / 28 AS expected
    FROM daily
)
SELECT property_id, day, hits, expected,
       CASE WHEN hits > 2 * expected THEN 'spike' WHEN hits < expected / 2 THEN 'drop' END AS alert
FROM compared WHERE day >= DATE '2023-09-29'
