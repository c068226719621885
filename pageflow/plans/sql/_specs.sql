-- Shared prefix: report requests with resolved dates, row cap and problems.
WITH resolved AS (
    SELECT *, CASE WHEN start_date = 'today' THEN DATE '2024-01-31' WHEN start_date = 'yesterday' THEN DATE '2024-01-30'
             WHEN regexp_full_match(start_date, '[0-9]+daysAgo') THEN DATE '2024-01-31' - TRY_CAST(regexp_extract(start_date, '^([0-9]+)', 1) AS INTEGER)
             WHEN regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) END AS "start", CASE WHEN end_date = 'today' THEN DATE '2024-01-31' WHEN end_date = 'yesterday' THEN DATE '2024-01-30'
             WHEN regexp_full_match(end_date, '[0-9]+daysAgo') THEN DATE '2024-01-31' - TRY_CAST(regexp_extract(end_date, '^([0-9]+)', 1) AS INTEGER)
             WHEN regexp_full_match(end_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(end_date, '%Y-%m-%d') AS DATE) END AS "end",
           CASE WHEN row_limit IS NULL OR row_limit = 0 THEN 10000 WHEN row_limit > 0 THEN row_limit END AS row_cap
    FROM report_specs
), checked AS (
    SELECT *, list_filter([
        CASE WHEN "start" IS NULL THEN 'bad_start_date' END,
        CASE WHEN "end" IS NULL THEN 'bad_end_date' END,
        CASE WHEN "end" < "start" THEN 'end_before_start' END,
        CASE WHEN len(list_filter(dimensions, lambda d: NOT list_contains(['date', 'pagePath', 'source', 'medium', 'deviceCategory', 'country', 'eventName', 'hour'], d))) > 0 THEN 'unknown_dimension' END,
        CASE WHEN len(list_distinct(dimensions)) < len(dimensions) THEN 'repeated_dimension' END,
        CASE WHEN len(list_filter(metrics, lambda m: NOT list_contains(['sessions', 'totalUsers', 'screenPageViews', 'eventCount'], m))) > 0 THEN 'unknown_metric' END,
        CASE WHEN len(list_distinct(metrics)) < len(metrics) THEN 'repeated_metric' END,
        CASE WHEN len(metrics) = 0 THEN 'no_metrics' END,
        CASE WHEN row_limit < 0 THEN 'negative_limit' END
    ], lambda x: x IS NOT NULL) AS problems
    FROM resolved
)
