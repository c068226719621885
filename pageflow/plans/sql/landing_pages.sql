{sessions}
, visits AS (
    SELECT property_id, user_id, session_index, count(*) AS hits,
           count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
           first(page_path ORDER BY ts, hit_id) AS landing_page,
           first(source ORDER BY ts, hit_id) AS source,
           first(medium ORDER BY ts, hit_id) AS medium
    FROM session_hits GROUP BY property_id, user_id, session_index
)
SELECT property_id, landing_page, source, medium, count(*) AS sessions,
       count(*) FILTER (WHERE hits = 1) AS bounces,
       CAST(sum(page_views) AS BIGINT) AS page_views, CAST(sum(hits) AS BIGINT) AS hits,
       ((200 * count(*) FILTER (WHERE hits = 1) + count(*)) // (2 * count(*)))::DOUBLE / 100 AS bounce_rate
FROM visits GROUP BY ALL
