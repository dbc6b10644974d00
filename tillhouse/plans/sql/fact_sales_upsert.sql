WITH orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
)
SELECT order_id, customer_id, order_timestamp::DATE AS order_date, order_timestamp, order_status,
    payment_method, shipping_city, store_id, shipping_country, total_order_amount, source_system, ingestion_date
FROM orders
