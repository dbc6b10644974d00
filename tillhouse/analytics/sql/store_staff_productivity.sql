WITH stores AS (
    SELECT * FROM stores_raw
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY ingestion_date DESC) = 1
),
employees AS (
    SELECT * FROM employees_raw
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
recent AS (
    SELECT * FROM orders WHERE order_timestamp::DATE BETWEEN DATE '2024-07-01' AND DATE '2025-06-30'
),
figures AS (
    SELECT store_id, store_name,
        (SELECT count(*) FROM employees WHERE store_id = s.store_id) AS headcount,
        (SELECT coalesce(sum(salary), 0) FROM employees WHERE store_id = s.store_id) AS payroll,
        (SELECT count(*) FROM recent WHERE store_id = s.store_id) AS order_count,
        (SELECT coalesce(sum(total_order_amount), 0) FROM recent WHERE store_id = s.store_id) AS revenue
    FROM stores AS s
)
SELECT *, revenue::DOUBLE / nullif(headcount, 0) AS revenue_per_employee FROM figures
