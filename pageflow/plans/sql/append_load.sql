{incoming}
SELECT * FROM incoming UNION ALL SELECT * FROM warehouse_rows
