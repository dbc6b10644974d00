WITH current_lines AS (
    FROM order_items_raw QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
), current_orders AS (
    FROM orders_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
), current_products AS (
    FROM products_raw QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
), sold AS (
    SELECT product_id, quantity, quantity * unit_price::DECIMAL(20, 2) - discount_amount AS net,
        order_timestamp >= TIMESTAMP '2024-07-01' AS recent
    FROM current_lines JOIN current_orders USING (order_id)
    WHERE net IS NOT NULL AND order_timestamp::DATE BETWEEN DATE '2023-07-01' AND DATE '2025-06-30'
), years AS (
    SELECT product_id,
        coalesce(sum(quantity) FILTER (NOT recent), 0) AS old_units,
        coalesce(sum(quantity) FILTER (recent), 0) AS new_units,
        coalesce(sum(net) FILTER (NOT recent), 0) AS old_net,
        coalesce(sum(net) FILTER (recent), 0) AS new_net
    FROM sold
    GROUP BY product_id
), priced AS (
    SELECT *, old_units > 0 AND new_units > 0 AS continued,
        (old_net * 100)::HUGEINT * (new_units - old_units) AS scaled,
        (sign(scaled) * ((2 * abs(scaled) + old_units) // nullif(2 * old_units, 0)))::DECIMAL(30, 0) * 0.01 AS volume
    FROM years
)
SELECT category, sum(old_net) AS revenue_before,
    coalesce(sum(volume) FILTER (continued), 0) AS volume_effect,
    coalesce(sum(new_net - old_net) FILTER (continued), 0) - volume_effect AS price_effect,
    coalesce(sum(new_net - old_net) FILTER (NOT continued), 0) AS assortment_effect,
    sum(new_net) AS revenue_after
FROM priced LEFT JOIN current_products USING (product_id)
GROUP BY category
