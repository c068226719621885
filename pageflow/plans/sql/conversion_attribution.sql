{sessions}
, visits AS (
    SELECT property_id, user_id, session_index, min(ts) AS started_at,
           first(source ORDER BY ts, hit_id) AS source, first(medium ORDER BY ts, hit_id) AS medium
    FROM session_hits GROUP BY ALL
), touches AS (
    SELECT h.hit_id, v.*, row_number() OVER (PARTITION BY h.hit_id ORDER BY v.session_index DESC) AS back
    FROM session_hits h JOIN visits v USING (property_id, user_id)
    WHERE h.event_name = 'form_submit' AND v.session_index <= h.session_index AND lower(trim(v.source)) <> '(direct)'
      AND epoch_us(h.ts) - epoch_us(v.started_at) <= 720 * 3600000000
)
SELECT h.hit_id, h.property_id, h.user_id, h.ts AS converted_at,
       CASE WHEN t.hit_id IS NULL THEN '(direct)' ELSE t.source END AS source,
       CASE WHEN t.hit_id IS NULL THEN '(none)' ELSE t.medium END AS medium,
       t.started_at AS touch_started_at, CAST(h.session_index - 1 AS BIGINT) AS prior_sessions
FROM session_hits h LEFT JOIN (SELECT * FROM touches WHERE back = 1) t ON t.hit_id = h.hit_id
WHERE h.event_name = 'form_submit'
