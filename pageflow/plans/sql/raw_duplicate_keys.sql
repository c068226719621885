{typed_dates}
SELECT parsed AS event_date, page_path, source, medium, count(*) AS copies,
       count(DISTINCT processed_at) AS loads
FROM dated WHERE parsed IS NOT NULL AND page_path IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
