{sessions}
, tagged AS (
    SELECT *, nullif(substr(list_filter(string_split(regexp_extract(page_path, '^[^?]*\?([^#]*)', 1), '&'),
                                        lambda p: starts_with(p, 'utm_campaign='))[1], 14), '') AS tag
    FROM session_hits
), visits AS (
    SELECT property_id, user_id, session_index, first(tag ORDER BY ts, hit_id) FILTER (WHERE tag IS NOT NULL) AS campaign,
           count(*) FILTER (WHERE event_name = 'page_view') AS views, count(*) FILTER (WHERE event_name = 'form_submit') AS forms
    FROM tagged GROUP BY ALL
)
SELECT property_id, campaign, count(*) AS sessions, count(DISTINCT user_id) AS total_users,
       CAST(sum(views) AS BIGINT) AS screen_page_views, CAST(sum(forms) AS BIGINT) AS conversions
FROM visits WHERE campaign IS NOT NULL GROUP BY ALL
