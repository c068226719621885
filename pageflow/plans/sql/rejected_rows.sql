{typed}
SELECT * FROM (
    SELECT *, list_filter([
        CASE WHEN event_date IS NULL THEN 'event_date_not_null' END,
        CASE WHEN page_path IS NULL THEN 'page_path_not_null' END,
        CASE WHEN coalesce(sessions >= 0, false) = false THEN 'sessions_non_negative' END,
        CASE WHEN coalesce(total_users >= 0, false) = false THEN 'total_users_non_negative' END,
        CASE WHEN coalesce(screen_page_views >= 0, false) = false THEN 'screen_page_views_non_negative' END,
        CASE WHEN coalesce(event_count >= 0, false) = false THEN 'event_count_non_negative' END
    ], lambda x: x IS NOT NULL) AS failed_rules
    FROM typed
) WHERE len(failed_rules) > 0
