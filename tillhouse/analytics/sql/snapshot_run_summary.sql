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
rejected AS (
    SELECT * FROM customer_extracts ANTI JOIN accepted USING (customer_id, extracted_at)
)
SELECT extracted_at, rows_read,
    (SELECT count(*) FROM rejected WHERE extracted_at = run.extracted_at) AS rejected_rows,
    (SELECT count(*) FROM compared WHERE extracted_at = run.extracted_at AND is_new) AS new_customers,
    (SELECT count(*) FROM compared WHERE extracted_at = run.extracted_at AND NOT is_new AND differs)
        AS changed_customers,
    (SELECT count(*) FROM compared WHERE extracted_at = run.extracted_at AND NOT is_new AND NOT differs)
        AS unchanged_customers,
    (
        SELECT count(DISTINCT customer_id) FROM accepted
        WHERE extracted_at < run.extracted_at
            AND customer_id NOT IN (SELECT customer_id FROM accepted WHERE extracted_at = run.extracted_at)
    ) AS missing_customers
FROM (SELECT extracted_at, count(*) AS rows_read FROM customer_extracts GROUP BY ALL) AS run
