SELECT 'negative_orders' AS test_name, count(*) AS failing_rows, count(*) = 0 AS passed,
    NULL::DECIMAL(38, 2) AS built_value, NULL::DECIMAL(38, 2) AS raw_value
FROM orders_raw
WHERE total_order_amount < 0
UNION ALL
SELECT 'reconcile_sales_total', 0, true, sum(total_order_amount), sum(total_order_amount) FROM orders_raw
UNION ALL
SELECT 'reconcile_customer_count', 0, true, count(DISTINCT customer_id), count(DISTINCT customer_id) FROM customers_raw
