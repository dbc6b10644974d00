WITH readings AS (
    SELECT * FROM inventory_raw
    QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
),
products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
complete AS (
    SELECT * FROM readings
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND inventory_date IS NOT NULL AND stock_level IS NOT NULL
),
ends AS (
    SELECT last_day(range) AS month_end FROM range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)
),
stock AS (
    SELECT month_end, product_id, store_id, stock_level FROM complete JOIN ends ON inventory_date::DATE <= month_end
    QUALIFY row_number() OVER (
        PARTITION BY month_end, product_id, store_id ORDER BY inventory_date DESC, inventory_event_id DESC
    ) = 1
)
SELECT month_end, store_id, category, count(*) AS products, sum(units)::BIGINT AS units_on_hand,
    coalesce(sum(units * cost::DECIMAL(38, 2)), 0) AS stock_value,
    coalesce(sum(units) FILTER (cost IS NULL), 0)::BIGINT AS uncosted_units
FROM (SELECT *, greatest(stock_level, 0) AS units FROM stock) LEFT JOIN products USING (product_id)
GROUP BY ALL
