{typed_dates}
SELECT DISTINCT date AS raw_date, parsed FROM dated
