{sessions}
, exits AS (
    SELECT property_id, page_path, count(*) AS exits
    FROM (SELECT property_id, user_id, session_index,
                 last(page_path ORDER BY ts, hit_id) AS page_path
          FROM session_hits GROUP BY property_id, user_id, session_index)
    GROUP BY ALL
), views AS (
    SELECT property_id, page_path, count(*) AS page_views
    FROM session_hits WHERE event_name = 'page_view' GROUP BY ALL
)
SELECT coalesce(e.property_id, v.property_id) AS property_id,
       CASE WHEN e.property_id IS NOT NULL THEN e.page_path ELSE v.page_path END AS page_path,
       coalesce(exits, 0) AS exits, coalesce(page_views, 0) AS page_views,
       CASE WHEN coalesce(page_views, 0) > 0
            THEN ((200 * coalesce(exits, 0) + page_views) // (2 * page_views))::DOUBLE / 100
            ELSE 0.0 END AS exit_rate
FROM exits e FULL OUTER JOIN views v
  ON e.property_id = v.property_id AND e.page_path IS NOT DISTINCT FROM v.page_path
