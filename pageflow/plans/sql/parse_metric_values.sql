WITH v AS (
    SELECT sessions AS raw_value FROM raw_rows UNION SELECT total_users FROM raw_rows
    UNION SELECT screen_page_views FROM raw_rows UNION SELECT event_count FROM raw_rows
)
SELECT raw_value,
       CASE WHEN regexp_full_match(trim(raw_value), '[+-]?[0-9]+') THEN TRY_CAST(trim(raw_value) AS INTEGER) END AS parsed
FROM v
