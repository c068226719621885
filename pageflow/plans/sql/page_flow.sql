{sessions}
, moves AS (
    SELECT property_id, user_id, session_index, page_path AS from_page,
           lead(page_path) OVER w AS to_page, lead(hit_id) OVER w AS next_view
    FROM session_hits WHERE event_name = 'page_view'
    WINDOW w AS (PARTITION BY property_id, user_id, session_index ORDER BY ts, hit_id)
), flow AS (
    SELECT property_id, from_page, to_page, count(*) AS moves,
           count(DISTINCT (user_id, session_index)) AS sessions, count(DISTINCT user_id) AS total_users
    FROM moves WHERE next_view IS NOT NULL GROUP BY ALL
)
SELECT *, moves::DOUBLE / (sum(moves) OVER (PARTITION BY property_id, from_page))::DOUBLE AS share FROM flow
