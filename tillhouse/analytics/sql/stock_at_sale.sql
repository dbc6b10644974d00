WITH lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
readings AS (
    SELECT * FROM inventory_raw
    QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
),
complete AS (
    SELECT * FROM readings
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND inventory_date IS NOT NULL AND stock_level IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, store_id, inventory_date ORDER BY inventory_event_id DESC) = 1
),
sales AS (
    SELECT order_item_id, product_id, store_id, order_timestamp, quantity FROM lines LEFT JOIN orders USING (order_id)
)
SELECT sales.*, stock_level, inventory_date AS reading_time,
    CASE WHEN stock_level IS NOT NULL THEN quantity > 0 AND quantity > stock_level END AS oversold
FROM sales
ASOF LEFT JOIN complete ON complete.product_id = sales.product_id AND complete.store_id = sales.store_id
    AND inventory_date <= order_timestamp
