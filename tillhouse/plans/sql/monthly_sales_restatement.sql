SELECT year(order_timestamp) AS year, month(order_timestamp) AS month, bool_and(arrived) AS is_new,
    count(*) FILTER (arrived) AS arrived_rows,
    sum(total_order_amount) FILTER (NOT arrived) AS sales_before,
    count(DISTINCT order_id) FILTER (NOT arrived) AS transactions_before,
    sum(total_order_amount) AS sales_after, count(DISTINCT order_id) AS transactions_after
FROM (SELECT *, ingestion_date >= TIMESTAMP '2025-01-01' AS arrived FROM orders_raw)
GROUP BY 1, 2
HAVING arrived_rows > 0
