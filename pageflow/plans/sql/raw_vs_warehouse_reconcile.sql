{typed}
, r AS (SELECT event_date, count(*) AS n, coalesce(sum(sessions), 0) AS s FROM typed
        WHERE event_date IS NOT NULL AND page_path IS NOT NULL GROUP BY event_date),
  w AS (SELECT event_date, count(*) AS n, coalesce(sum(sessions), 0) AS s FROM warehouse_rows GROUP BY event_date)
SELECT coalesce(r.event_date, w.event_date) AS event_date,
       CAST(coalesce(r.n, 0) AS BIGINT) AS raw_rows, CAST(coalesce(w.n, 0) AS BIGINT) AS warehouse_rows,
       CAST(coalesce(r.s, 0) AS BIGINT) AS raw_sessions, CAST(coalesce(w.s, 0) AS BIGINT) AS warehouse_sessions,
       CAST(coalesce(r.s, 0) - coalesce(w.s, 0) AS BIGINT) AS difference
FROM r FULL OUTER JOIN w ON r.event_date = w.event_date
