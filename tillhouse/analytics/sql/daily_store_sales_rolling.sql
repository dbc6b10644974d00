WITH orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
dated AS (
    SELECT *, order_timestamp::DATE AS sales_date FROM orders
    WHERE store_id IS NOT NULL AND sales_date BETWEEN DATE '2025-06-30' - 1824 AND DATE '2025-06-30'
),
grid AS (
    SELECT store_id, DATE '2025-06-30' - unnest(generate_series(0, 1824))::INTEGER AS sales_date
    FROM (SELECT DISTINCT store_id FROM dated)
),
days AS (
    SELECT store_id, sales_date, count(order_id) AS order_count, coalesce(sum(total_order_amount), 0) AS revenue
    FROM grid LEFT JOIN dated USING (store_id, sales_date)
    GROUP BY ALL
)
SELECT *,
    sum(revenue) OVER (PARTITION BY store_id ORDER BY sales_date ROWS 6 PRECEDING) AS revenue_7d,
    sum(revenue) OVER (PARTITION BY store_id ORDER BY sales_date ROWS 27 PRECEDING) AS revenue_28d
FROM days
