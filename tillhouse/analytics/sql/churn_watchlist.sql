WITH customers AS (
    SELECT * FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
),
lifetime AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_order_amount) AS total_spend,
        max(order_timestamp)::DATE AS last_order_date
    FROM orders_raw
    GROUP BY customer_id
)
SELECT customer_id, customer_name, email, region, total_spend,
    DATE '2025-06-30' - last_order_date AS days_since_last_order,
    row_number() OVER (PARTITION BY region ORDER BY total_spend DESC, customer_id) AS region_rank
FROM lifetime LEFT JOIN customers USING (customer_id)
WHERE customer_id IS NOT NULL AND total_spend >= 10000 AND days_since_last_order > 90
