{sessions}
SELECT property_id, user_id, session_index, min(ts) AS started_at, max(ts) AS ended_at,
       (epoch_us(max(ts)) - epoch_us(min(ts))) / 1000000.0 AS duration_seconds,
       count(*) AS hits, count(*) FILTER (WHERE event_name = 'page_view') AS page_views,
       first(page_path ORDER BY ts, hit_id) AS landing_page,
       first(source ORDER BY ts, hit_id) AS source,
       first(medium ORDER BY ts, hit_id) AS medium
FROM session_hits GROUP BY property_id, user_id, session_index
