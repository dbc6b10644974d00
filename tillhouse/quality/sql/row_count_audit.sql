WITH counted (table_name, row_count, distinct_ids, distinct_rows, last_ingestion) AS (
    SELECT 'orders_raw', count(*), count(DISTINCT order_id), count(DISTINCT raw), max(ingestion_date)
    FROM orders_raw AS raw
    UNION ALL
    SELECT 'order_items_raw', count(*), count(DISTINCT order_item_id), count(DISTINCT raw), max(ingestion_date)
    FROM order_items_raw AS raw
    UNION ALL
    SELECT 'products_raw', count(*), count(DISTINCT product_id), count(DISTINCT raw), max(ingestion_date)
    FROM products_raw AS raw
    UNION ALL
    SELECT 'customers_raw', count(*), count(DISTINCT customer_id), count(DISTINCT raw), max(ingestion_date)
    FROM customers_raw AS raw
    UNION ALL
    SELECT 'stores_raw', count(*), count(DISTINCT store_id), count(DISTINCT raw), max(ingestion_date)
    FROM stores_raw AS raw
    UNION ALL
    SELECT 'employees_raw', count(*), count(DISTINCT employee_id), count(DISTINCT raw), max(ingestion_date)
    FROM employees_raw AS raw
    UNION ALL
    SELECT 'inventory_raw', count(*), count(DISTINCT inventory_event_id), count(DISTINCT raw), max(ingestion_date)
    FROM inventory_raw AS raw
)
SELECT table_name, row_count, distinct_ids, row_count - distinct_rows AS repeated_rows,
    distinct_rows - distinct_ids AS superseded_rows, last_ingestion
FROM counted
