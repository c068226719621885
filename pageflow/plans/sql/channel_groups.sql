{sessions}
, visits AS (
    SELECT property_id, user_id, session_index, count(*) AS hits, count(*) FILTER (WHERE event_name = 'page_view') AS views,
           lower(trim(first(source ORDER BY ts, hit_id))) AS s, lower(trim(first(medium ORDER BY ts, hit_id))) AS m
    FROM session_hits GROUP BY ALL
), grouped AS (
    SELECT *, CASE WHEN s = '(direct)' AND (m IS NULL OR m IN ('(none)', '(not set)')) THEN 'Direct'
                   WHEN m = 'organic' THEN 'Organic Search' WHEN m IN ('cpc', 'ppc', 'paidsearch') THEN 'Paid Search'
                   WHEN m = 'referral' THEN 'Referral' WHEN m = 'email' THEN 'Email' WHEN m = 'social' THEN 'Social'
                   ELSE 'Unassigned' END AS channel FROM visits
), sums AS (
    SELECT property_id, channel, count(*) AS sessions, count(DISTINCT user_id) AS total_users,
           CAST(sum(views) AS BIGINT) AS screen_page_views, CAST(sum(hits) AS BIGINT) AS event_count
    FROM grouped GROUP BY ALL
)
SELECT *, floor((200 * screen_page_views + sessions) / (2 * sessions)) / 100 AS pages_per_session,
       floor((200 * sessions + total_users) / (2 * total_users)) / 100 AS sessions_per_user,
       floor((200 * event_count + sessions) / (2 * sessions)) / 100 AS events_per_session
FROM sums
