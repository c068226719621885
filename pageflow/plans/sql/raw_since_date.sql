{typed_dates}
SELECT date, page_path, sessions FROM dated WHERE parsed >= DATE '2024-01-01'
