WITH products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
readings AS (
    SELECT * FROM inventory_raw
    QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
),
lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
complete AS (
    SELECT * FROM readings
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND inventory_date IS NOT NULL AND stock_level IS NOT NULL
),
sold AS (
    SELECT product_id, store_id, quantity, order_timestamp::DATE AS day FROM lines JOIN orders USING (order_id)
),
stock AS (
    SELECT product_id, store_id, stock_level AS current_stock FROM complete
    WHERE inventory_date::DATE <= DATE '2025-06-30'
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id ORDER BY inventory_date DESC, inventory_event_id DESC
    ) = 1
),
shelves AS (
    SELECT product_id, store_id, current_stock,
        coalesce(sum(quantity) FILTER (day BETWEEN DATE '2025-04-01' AND DATE '2025-06-30'), 0)::BIGINT AS units,
        max(day) FILTER (quantity > 0 AND day <= DATE '2025-06-30') AS last_sale_date
    FROM stock LEFT JOIN sold USING (product_id, store_id)
    GROUP BY ALL
)
SELECT product_id, store_id, current_stock, current_stock * cost::DECIMAL(38, 2) AS tied_capital, last_sale_date
FROM shelves LEFT JOIN products USING (product_id)
WHERE current_stock > 0 AND units = 0
