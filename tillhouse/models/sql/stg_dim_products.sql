SELECT * EXCLUDE (ingestion_date) FROM products_raw
