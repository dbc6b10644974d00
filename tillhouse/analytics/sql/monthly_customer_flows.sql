WITH current_orders AS (
    FROM orders_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
), visits AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_timestamp)::DATE AS sales_month
    FROM current_orders
    WHERE customer_id IS NOT NULL AND order_timestamp::DATE <= DATE '2025-06-30'
), compared AS (
    SELECT sales_month, first_month, coalesce(buys, false) AS buys, coalesce(bought, false) AS bought
    FROM (SELECT *, true AS buys FROM visits)
    FULL JOIN (SELECT customer_id, (sales_month + INTERVAL 1 MONTH)::DATE AS sales_month, true AS bought FROM visits)
        USING (customer_id, sales_month)
    JOIN (SELECT customer_id, min(sales_month) AS first_month FROM visits GROUP BY customer_id) USING (customer_id)
)
SELECT sales_month, count(*) FILTER (buys) AS active_customers,
    count(*) FILTER (sales_month = first_month) AS new_customers,
    count(*) FILTER (buys AND bought) AS retained_customers,
    count(*) FILTER (buys AND NOT bought AND sales_month > first_month) AS returning_customers,
    count(*) FILTER (NOT buys) AS lapsed_customers
FROM compared
WHERE sales_month <= DATE '2025-06-30'
GROUP BY sales_month
