{incoming}
SELECT * FROM incoming
UNION ALL
SELECT * FROM warehouse_rows WHERE event_date NOT IN (SELECT DISTINCT event_date FROM incoming)
