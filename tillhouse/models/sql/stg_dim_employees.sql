SELECT * EXCLUDE (ingestion_date) FROM employees_raw
