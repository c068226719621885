{typed}
SELECT * FROM typed
