SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_order_amount) AS total_spend,
    max(order_timestamp)::DATE AS last_order_date
FROM orders_raw
GROUP BY customer_id
