SELECT order_item_id, line.ingestion_date AS line_ingested_at, header.ingestion_date AS header_ingested_at,
    line.order_id, product_id, quantity, customer_id, store_id, order_timestamp
FROM (SELECT DISTINCT * FROM order_items_raw) AS line
LEFT JOIN (SELECT DISTINCT * FROM orders_raw) AS header ON header.order_id = line.order_id
    AND header.ingestion_date BETWEEN line.ingestion_date - INTERVAL 48 HOUR AND line.ingestion_date + INTERVAL 48 HOUR
