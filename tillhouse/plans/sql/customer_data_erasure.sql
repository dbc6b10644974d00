WITH accepted AS (
    SELECT * FROM (SELECT DISTINCT * FROM customer_extracts WHERE customer_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY customer_id, extracted_at) = 1
),
compared AS (
    SELECT *, row_number() OVER runs = 1 AS is_new,
        customer_name IS DISTINCT FROM lag(customer_name) OVER runs OR email IS DISTINCT FROM lag(email) OVER runs
            OR region IS DISTINCT FROM lag(region) OVER runs AS differs
    FROM accepted
    WINDOW runs AS (PARTITION BY customer_id ORDER BY extracted_at)
),
history AS (
    SELECT * EXCLUDE (extracted_at, is_new, differs), extracted_at AS valid_from,
        lead(extracted_at) OVER (PARTITION BY customer_id ORDER BY extracted_at) AS valid_to
    FROM compared
    WHERE is_new OR differs
),
active AS (
    SELECT customer_id FROM customers_raw WHERE signup_date >= TIMESTAMP '2022-07-01'
    UNION SELECT customer_id FROM customer_extracts WHERE signup_date >= TIMESTAMP '2022-07-01'
    UNION SELECT customer_id FROM orders_raw WHERE order_timestamp >= TIMESTAMP '2022-07-01'
),
stored AS (
    SELECT unnest(['customers_raw', 'dim_customers']) AS table_name, * FROM customers_raw
    UNION ALL BY NAME SELECT 'dim_customer_snapshot' AS table_name, * FROM history
),
marked AS (
    SELECT stored.*, active.customer_id IS NULL AS erased FROM stored LEFT JOIN active USING (customer_id)
)
SELECT table_name, customer_id, if(erased, NULL, customer_name) AS customer_name, if(erased, NULL, email) AS email,
    region, valid_from, valid_to, erased
FROM marked
