SELECT customer_id, sum(total_order_amount) AS total_spend,
    11 - ntile(10) OVER (ORDER BY sum(total_order_amount) DESC NULLS LAST, customer_id NULLS LAST) AS spend_score
FROM orders_raw
GROUP BY customer_id
