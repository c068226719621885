{sessions}
, visits AS (
    SELECT property_id, user_id, session_index,
           string_agg(CASE event_name WHEN 'page_view' THEN '1' WHEN 'scroll' THEN '2' WHEN 'click' THEN '3'
                                      WHEN 'form_submit' THEN '4' ELSE '0' END, '' ORDER BY ts, hit_id) AS events
    FROM session_hits GROUP BY ALL
), steps AS (
    SELECT * FROM (VALUES (1, 'page_view', '%1%'), (2, 'scroll', '%1%2%'), (3, 'click', '%1%2%3%'),
                          (4, 'form_submit', '%1%2%3%4%')) t(step, event_name, pattern)
), counted AS (
    SELECT property_id, step, event_name, count(*) FILTER (WHERE events LIKE pattern) AS sessions,
           count(DISTINCT user_id) FILTER (WHERE events LIKE pattern) AS total_users
    FROM visits, steps GROUP BY ALL
)
SELECT *, coalesce(sessions / nullif(max(sessions) OVER (PARTITION BY property_id), 0), 0.0) AS conversion_rate FROM counted
