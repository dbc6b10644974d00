SELECT * EXCLUDE (ingestion_date) FROM order_items_raw
