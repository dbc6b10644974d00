WITH lifetime AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_order_amount) AS total_spend,
        max(order_timestamp)::DATE AS last_order_date
    FROM orders_raw
    GROUP BY customer_id
)
SELECT *, DATE '2025-06-30' - last_order_date AS days_since_last_order,
    CASE WHEN total_spend >= 10000 THEN 'High-Value' WHEN total_spend BETWEEN 2500 AND 9999 THEN 'Medium-Value'
        WHEN total_spend < 2500 THEN 'Low-Value' ELSE 'Unknown' END AS customer_segment
FROM lifetime
