WITH orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
days AS (
    SELECT DISTINCT customer_id, order_timestamp::DATE AS day FROM orders
    WHERE customer_id IS NOT NULL AND day <= DATE '2025-06-30'
)
SELECT customer_id, count(*) AS purchase_days, avg(gap) AS mean_gap, median(gap) AS median_gap, max(gap) AS max_gap,
    DATE '2025-06-30' - max(day) AS days_away, days_away > max_gap AS overdue
FROM (SELECT *, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM days)
GROUP BY customer_id
HAVING purchase_days >= 2
