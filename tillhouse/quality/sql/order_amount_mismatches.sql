WITH orders AS (
    SELECT * FROM orders_raw
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
),
lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
summed AS (
    SELECT order_id, sum(net) AS lines_amount, count(*) - count(net) AS skipped
    FROM (SELECT order_id, quantity * unit_price::DECIMAL(38, 2) - discount_amount AS net FROM lines)
    WHERE order_id IS NOT NULL
    GROUP BY order_id
)
SELECT order_id,
    CASE WHEN ingestion_date IS NULL THEN 'no_header' WHEN skipped IS NULL THEN 'no_lines'
        WHEN total_order_amount IS NULL OR skipped > 0 THEN 'incomplete'
        WHEN total_order_amount <> lines_amount THEN 'amount_differs' END AS issue,
    total_order_amount AS header_amount, lines_amount, total_order_amount - lines_amount AS difference
FROM orders FULL JOIN summed USING (order_id)
WHERE issue IS NOT NULL
