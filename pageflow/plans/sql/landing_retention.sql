{landing}
SELECT file_path, property_id, report_date FROM docs
WHERE report_date IS NULL OR report_date >= DATE '2024-01-01'
