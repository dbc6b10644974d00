WITH products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
customers AS (
    SELECT * FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
),
calendar AS (
    SELECT range::DATE AS date_id, year(range) AS year, quarter(range) AS quarter
    FROM range(DATE '2025-06-30' - 4999, DATE '2025-07-01', INTERVAL 1 DAY)
)
SELECT category, brand, region, year, count(*) AS line_count, sum(quantity)::BIGINT AS units,
    sum(net) AS net_revenue, sum(net - quantity * cost::DECIMAL(38, 2)) AS margin
FROM (SELECT *, quantity * unit_price::DECIMAL(38, 2) - discount_amount AS net FROM order_items_raw)
LEFT JOIN products USING (product_id)
LEFT JOIN orders USING (order_id)
LEFT JOIN customers USING (customer_id)
LEFT JOIN calendar ON date_id = order_timestamp::DATE
GROUP BY ALL
