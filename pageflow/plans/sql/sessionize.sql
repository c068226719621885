{sessions}
SELECT hit_id, property_id, user_id, ts, session_index FROM session_hits
