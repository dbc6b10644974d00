WITH earlier AS (
    SELECT customer_id, customer_name, email, region FROM customers_raw
    WHERE ingestion_date < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
),
later AS (
    SELECT customer_id, customer_name, email, region FROM customers_raw
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
)
SELECT DATE '2024-12-31' AS as_of, count(*) AS sales_rows, sum(total_order_amount) AS total_sales,
    count(DISTINCT [customer_id]) AS scored_customers,
    (count(*) FILTER (total_order_amount < 0) > 0)::BIGINT AS failed_tests,
    (SELECT count(*) FROM earlier) AS history_rows,
    (SELECT count(*) FROM earlier) AS open_versions
FROM orders_raw
WHERE ingestion_date < TIMESTAMP '2025-01-01'
UNION ALL
SELECT DATE '2025-06-30' AS as_of, count(*) AS sales_rows, sum(total_order_amount) AS total_sales,
    count(DISTINCT [customer_id]) AS scored_customers,
    (count(*) FILTER (total_order_amount < 0) > 0)::BIGINT AS failed_tests,
    (SELECT count(*) FROM (FROM earlier UNION FROM later)) AS history_rows,
    (SELECT count(*) FROM later) AS open_versions
FROM orders_raw
