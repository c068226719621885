WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY received_at) AS copy_no FROM hits
    ) WHERE copy_no = 1
), weeks AS (
    SELECT DISTINCT property_id, user_id,
           CAST(date_trunc('week', CAST(ts AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week
    FROM firsts
), marked AS (
    SELECT *, min(week) OVER (PARTITION BY property_id, user_id) AS cohort_week FROM weeks
), counts AS (
    SELECT property_id, cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset,
           count(*) AS users
    FROM marked GROUP BY ALL
)
SELECT *, sum(users) FILTER (WHERE week_offset = 0) OVER (PARTITION BY property_id, cohort_week)
          AS cohort_users
FROM counts
