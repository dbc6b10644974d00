SELECT * EXCLUDE (ingestion_date) FROM stores_raw
