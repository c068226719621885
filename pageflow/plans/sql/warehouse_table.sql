SELECT * FROM warehouse_rows
