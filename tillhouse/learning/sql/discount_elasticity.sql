WITH lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
products AS (
    SELECT * FROM products_raw
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
),
points AS (
    SELECT category, ln(1 - discount_amount::DOUBLE / gross::DOUBLE) AS x, ln(quantity) AS y
    FROM (SELECT *, quantity * unit_price::DECIMAL(38, 2) AS gross FROM lines) JOIN products USING (product_id)
    WHERE quantity > 0 AND unit_price > 0 AND discount_amount >= 0 AND discount_amount < gross
)
SELECT category, count(*) AS line_count,
    CASE WHEN var_pop(x) >= 0.000001 THEN regr_slope(y, x) END AS elasticity,
    CASE WHEN var_pop(x) >= 0.000001 THEN regr_intercept(y, x) END AS intercept
FROM points
GROUP BY category
