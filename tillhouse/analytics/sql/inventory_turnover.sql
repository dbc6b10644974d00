WITH current_lines AS (
    FROM order_items_raw QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
), current_orders AS (
    FROM orders_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
), current_products AS (
    FROM products_raw QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
), current_readings AS (
    FROM inventory_raw QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
), month_ends AS (
    SELECT last_day(DATE '2024-07-01' + to_months(months::INT)) AS month_end FROM range(12) AS steps(months)
), levels AS (
    SELECT product_id, store_id, month_end, greatest(stock_level, 0) AS units
    FROM current_readings JOIN month_ends ON inventory_date::DATE <= month_end
    WHERE store_id IS NOT NULL AND stock_level IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id, month_end ORDER BY inventory_date DESC, inventory_event_id DESC
    ) = 1
), sold AS (
    SELECT product_id, store_id, sum(quantity)::BIGINT AS units_sold,
        sum(quantity * unit_price::DECIMAL(20, 2) - discount_amount) AS net
    FROM current_lines JOIN current_orders USING (order_id)
    JOIN levels USING (product_id, store_id)
    WHERE unit_price IS NOT NULL AND discount_amount IS NOT NULL AND last_day(order_timestamp) = month_end
    GROUP BY product_id, store_id
), totals AS (
    SELECT store_id, category, sum(units_held * (cost * 100)::BIGINT) AS cents_held,
        coalesce(sum(units_sold * cost), 0) AS cost_of_sales, coalesce(sum(net - units_sold * cost), 0) AS gross_margin
    FROM (SELECT product_id, store_id, sum(units) AS units_held FROM levels GROUP BY product_id, store_id)
    LEFT JOIN sold USING (product_id, store_id)
    JOIN current_products USING (product_id)
    WHERE cost IS NOT NULL
    GROUP BY store_id, category
)
SELECT store_id, category,
    ((sign(cents_held) * ((abs(cents_held) + 6) // 12))::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) AS avg_stock_value,
    cost_of_sales, gross_margin,
    cost_of_sales::DOUBLE / nullif(avg_stock_value, 0)::DOUBLE AS turns,
    gross_margin::DOUBLE / nullif(avg_stock_value, 0)::DOUBLE AS return_on_stock
FROM totals
