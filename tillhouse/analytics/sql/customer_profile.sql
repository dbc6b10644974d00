WITH customers AS (
    SELECT * FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
bought AS (
    SELECT customer_id, product_id, category, quantity
    FROM lines JOIN orders USING (order_id) LEFT JOIN products USING (product_id)
    WHERE quantity > 0
)
SELECT customer_id, region,
    (SELECT count(*) FROM orders WHERE customer_id = c.customer_id) AS order_count,
    (SELECT coalesce(sum(total_order_amount), 0) FROM orders WHERE customer_id = c.customer_id) AS total_spend,
    (
        SELECT store_id FROM orders WHERE customer_id = c.customer_id AND store_id IS NOT NULL
        GROUP BY store_id ORDER BY count(*) DESC, store_id LIMIT 1
    ) AS home_store_id,
    (SELECT count(DISTINCT product_id) FROM bought WHERE customer_id = c.customer_id) AS distinct_products,
    (
        SELECT category FROM bought WHERE customer_id = c.customer_id AND category IS NOT NULL
        GROUP BY category ORDER BY sum(quantity) DESC, category LIMIT 1
    ) AS top_category
FROM customers AS c
