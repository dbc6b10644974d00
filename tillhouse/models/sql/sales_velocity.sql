WITH pace AS (
    SELECT product_id, store_id, sum(quantity)::BIGINT AS units
    FROM order_items_raw JOIN orders_raw USING (order_id)
    WHERE order_timestamp >= TIMESTAMP '2025-04-01'
    GROUP BY ALL
)
SELECT product_id, store_id, units AS units_sold_90d,
    sign(units) * ((abs(units) * 2000000 + 90) // 180) * 0.000001 AS avg_daily_units
FROM pace
