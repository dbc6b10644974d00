SELECT grouping(year, store_id, order_status, payment_method) AS grouping_level,
    year, store_id, order_status, payment_method, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS customer_count, coalesce(sum(total_order_amount), 0) AS revenue
FROM (SELECT *, year(order_timestamp) AS year FROM orders_raw)
GROUP BY CUBE (year, store_id, order_status, payment_method)
HAVING count(*) > 0
