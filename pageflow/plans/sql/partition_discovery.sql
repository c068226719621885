SELECT date, count(*) AS rows FROM raw_rows GROUP BY date
