-- Shared prefix: the report day's distinct hits numbered into sessions per (property, user).
WITH day_hits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY received_at) AS copy_no FROM hits
        WHERE CAST(ts AT TIME ZONE 'UTC' AS DATE) = DATE '2024-01-30'
    ) WHERE copy_no = 1
), gaps AS (
    SELECT *, CASE WHEN epoch_us(ts) - epoch_us(lag(ts) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS opens
    FROM day_hits WINDOW w AS (PARTITION BY property_id, user_id ORDER BY ts, hit_id)
), session_hits AS (
    SELECT *, DATE '2024-01-30' AS day,
        sum(opens) OVER (PARTITION BY property_id, user_id ORDER BY ts, hit_id ROWS UNBOUNDED PRECEDING) AS session_index
    FROM gaps
)
