WITH stock AS (
    SELECT product_id, store_id, inventory_event_id, inventory_date AS inventory_timestamp, stock_level AS current_stock
    FROM inventory_raw
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id
        ORDER BY inventory_date DESC NULLS LAST, inventory_event_id DESC, ingestion_date DESC
    ) = 1
),
pace AS (
    SELECT product_id, store_id, sum(quantity)::BIGINT AS units
    FROM order_items_raw JOIN orders_raw USING (order_id)
    WHERE order_timestamp >= TIMESTAMP '2025-04-01'
    GROUP BY ALL
),
paced AS (
    SELECT product_id, store_id, current_stock, coalesce(units, 0) AS units
    FROM stock LEFT JOIN pace USING (product_id, store_id)
)
SELECT product_id, store_id, product_name, category, current_stock, units AS units_sold_90d,
    sign(units) * ((abs(units) * 2000000 + 90) // 180) * 0.000001 AS avg_daily_units,
    sign(current_stock) * sign(units) * ((abs(current_stock::BIGINT) * 1800 + abs(units))
        // nullif(2 * abs(units), 0)) * 0.1 AS days_of_supply
FROM paced LEFT JOIN products_raw USING (product_id)
