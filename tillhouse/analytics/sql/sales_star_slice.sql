WITH customers AS (
    SELECT * FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
),
stores AS (
    SELECT * FROM stores_raw
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY ingestion_date DESC) = 1
),
calendar AS (
    SELECT range::DATE AS date_id, year(range) AS year, quarter(range) AS quarter
    FROM range(DATE '2025-06-30' - 4999, DATE '2025-07-01', INTERVAL 1 DAY)
)
SELECT region, country, year, quarter, count(DISTINCT order_id) AS order_count, sum(total_order_amount) AS revenue
FROM orders_raw
LEFT JOIN customers USING (customer_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_id = order_timestamp::DATE
GROUP BY ALL
