{newest_raw}
SELECT * FROM newest_raw
