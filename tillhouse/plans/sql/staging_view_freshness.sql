SELECT 'stg_fact_sales' AS relation_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
    sum(total_order_amount) AS total_sales
FROM orders_raw
UNION ALL
SELECT 'fact_sales', count(*), count(DISTINCT order_id), sum(total_order_amount)
FROM orders_raw
WHERE ingestion_date < TIMESTAMP '2025-01-01'
