WITH months AS (
    SELECT year(order_timestamp) AS year, month(order_timestamp) AS month, sum(total_order_amount) AS total_sales,
        count(DISTINCT order_id) AS total_transactions
    FROM orders_raw
    GROUP BY ALL
)
-- Decimal division is done in floating point here, so the average is rounded in whole numbers.
SELECT *,
    sign(total_sales) * (((abs(total_sales) * 20000)::HUGEINT + total_transactions) // (2 * total_transactions))
        * 0.0001 AS avg_sales_per_transaction
FROM months
