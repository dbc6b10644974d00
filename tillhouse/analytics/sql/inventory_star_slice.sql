WITH products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
stores AS (
    SELECT * FROM stores_raw
    QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY ingestion_date DESC) = 1
),
calendar AS (
    SELECT range::DATE AS date_id, year(range) AS year, quarter(range) AS quarter
    FROM range(DATE '2025-06-30' - 4999, DATE '2025-07-01', INTERVAL 1 DAY)
)
SELECT category, city, year, quarter, count(*) AS readings, count(*) FILTER (stock_level <= 0) AS empty_readings,
    avg(stock_level) AS avg_stock_level
FROM inventory_raw
LEFT JOIN products USING (product_id)
LEFT JOIN stores USING (store_id)
LEFT JOIN calendar ON date_id = inventory_date::DATE
GROUP BY ALL
