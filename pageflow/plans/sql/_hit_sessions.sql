-- Shared prefix: distinct hits (earliest copy) numbered into sessions per (property, user).
WITH distinct_hits AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY received_at) AS copy_no FROM hits
    ) WHERE copy_no = 1
), gaps AS (
    SELECT *,
        CASE WHEN lag(ts) OVER w IS NULL
               OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000 THEN 1 ELSE 0 END AS opens
    FROM distinct_hits
    WINDOW w AS (PARTITION BY property_id, user_id ORDER BY ts, hit_id)
), session_hits AS (
    SELECT *, CAST(CAST(ts AT TIME ZONE 'UTC' AS DATE) AS DATE) AS day,
        CAST(sum(opens) OVER (PARTITION BY property_id, user_id ORDER BY ts, hit_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS session_index
    FROM gaps
)
