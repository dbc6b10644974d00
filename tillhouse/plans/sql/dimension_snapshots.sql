WITH entities AS (
    SELECT 'dim_product_snapshot' AS snapshot_name, product_id AS entity_id, ingestion_date,
        [category, price::VARCHAR, cost::VARCHAR, is_active::VARCHAR] AS checked
    FROM products_raw
    UNION ALL
    SELECT 'dim_employee_snapshot', employee_id, ingestion_date, [department, employment_type, store_id::VARCHAR]
    FROM employees_raw
),
runs AS (
    SELECT unnest(['2021-01-01', '2022-07-01', '2024-01-01', '2025-07-01']::TIMESTAMP[]) AS valid_from
),
seen AS (
    FROM entities JOIN runs ON ingestion_date <= valid_from OR valid_from = TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY snapshot_name, entity_id, valid_from ORDER BY ingestion_date DESC) = 1
),
opened AS (
    FROM seen
    QUALIFY checked IS DISTINCT FROM lag(checked) OVER (PARTITION BY snapshot_name, entity_id ORDER BY valid_from)
)
SELECT snapshot_name, entity_id, ingestion_date, valid_from,
    lead(valid_from) OVER (PARTITION BY snapshot_name, entity_id ORDER BY valid_from) AS valid_to
FROM opened
