WITH totals AS (
    SELECT order_id, sum(quantity * unit_price::DECIMAL(38, 2) - discount_amount) AS order_total
    FROM order_items_raw
    GROUP BY order_id
)
SELECT orders_raw.* REPLACE (TRY_CAST(order_total AS DECIMAL(12, 2)) AS total_order_amount)
FROM orders_raw JOIN totals USING (order_id)
