SELECT * FROM raw_rows WHERE date IN ('2024-01-15', '20240115')
