WITH orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
placed AS (
    SELECT *, date_trunc('month', min(order_timestamp) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM orders
    WHERE customer_id IS NOT NULL AND order_timestamp::DATE <= DATE '2025-06-30'
),
sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_timestamp) AS months_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(total_order_amount), 0) AS revenue
FROM placed JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
