WITH firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY hit_id ORDER BY received_at) AS copy_no FROM hits
    ) WHERE copy_no = 1
), days AS (
    SELECT DISTINCT property_id, user_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS date FROM firsts
), marked AS (
    SELECT *, min(date) OVER (PARTITION BY property_id, user_id) AS first_day FROM days
)
SELECT property_id, date, count(*) AS users,
       count(*) FILTER (WHERE date = first_day) AS new_users,
       count(*) FILTER (WHERE date > first_day) AS returning_users
FROM marked GROUP BY ALL
