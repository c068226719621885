SELECT property_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date,
       count(*) AS hits,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late_hits,
       count(*) FILTER (WHERE received_at < ts) AS ahead_hits,
       max(CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000.0) AS BIGINT)) AS max_delay_seconds
FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY received_at) AS copy_no
                     FROM hits) WHERE copy_no = 1)
GROUP BY ALL
