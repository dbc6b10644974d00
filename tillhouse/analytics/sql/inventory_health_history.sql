WITH readings AS (
    SELECT * FROM inventory_raw
    QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
),
lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
sold AS (
    SELECT product_id, store_id, quantity, order_timestamp::DATE AS day FROM lines JOIN orders USING (order_id)
),
ends AS (
    SELECT last_day(range) AS month_end FROM range(DATE '2024-07-01', DATE '2025-07-01', INTERVAL 1 MONTH)
),
stock AS (
    SELECT month_end, product_id, store_id, stock_level FROM readings JOIN ends ON inventory_date::DATE <= month_end
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY month_end, product_id, store_id ORDER BY inventory_date DESC, inventory_event_id DESC
    ) = 1
),
paced AS (
    SELECT month_end, product_id, store_id, stock_level,
        coalesce(sum(quantity) FILTER (day BETWEEN month_end - 90 AND month_end), 0)::BIGINT AS units
    FROM stock LEFT JOIN sold USING (product_id, store_id)
    GROUP BY ALL
),
supply AS (
    SELECT *,
        sign(stock_level) * sign(units) * ((abs(stock_level::BIGINT) * 1800 + abs(units))
            // nullif(2 * abs(units), 0)) * 0.1 AS days_of_supply
    FROM paced
)
SELECT month_end, store_id,
    CASE WHEN units = 0 THEN 'Dead Stock' WHEN days_of_supply IS NULL THEN 'No Recent Sales'
        WHEN days_of_supply < 7 THEN 'Stockout Risk' WHEN days_of_supply < 30 THEN 'Healthy'
        ELSE 'Overstocked' END AS stock_status,
    count(*) AS products
FROM supply
GROUP BY ALL
