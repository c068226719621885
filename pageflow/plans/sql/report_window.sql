SELECT * FROM hits
WHERE ts >= TIMESTAMPTZ '2024-01-30 00:00:00+00' AND ts < TIMESTAMPTZ '2024-01-31 00:00:00+00'
