SELECT p.property_id, p.property_name,
       coalesce(h.hits, 0) AS hits, coalesce(h.users, 0) AS users, h.first_ts, h.last_ts
FROM properties p
LEFT JOIN (SELECT property_id, count(DISTINCT hit_id) AS hits, count(DISTINCT user_id) AS users,
                  min(ts) AS first_ts, max(ts) AS last_ts
           FROM hits GROUP BY property_id) h USING (property_id)
