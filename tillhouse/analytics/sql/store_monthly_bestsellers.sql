WITH lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
sold AS (
    SELECT store_id, date_trunc('month', order_timestamp)::DATE AS sales_month, category, product_id,
        sum(quantity)::BIGINT AS units
    FROM lines JOIN orders USING (order_id) JOIN products USING (product_id)
    WHERE store_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, sales_month, category,
    row_number() OVER (PARTITION BY store_id, sales_month, category ORDER BY units DESC, product_id) AS product_rank,
    product_id, units
FROM sold
WHERE units > 0
QUALIFY product_rank <= 3
