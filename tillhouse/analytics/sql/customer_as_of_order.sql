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
)
SELECT order_id, orders_raw.customer_id, order_timestamp, total_order_amount, customer_name, email, region, valid_from
FROM orders_raw
LEFT JOIN history ON history.customer_id = orders_raw.customer_id
    AND order_timestamp >= valid_from AND order_timestamp < coalesce(valid_to, TIMESTAMP 'infinity')
