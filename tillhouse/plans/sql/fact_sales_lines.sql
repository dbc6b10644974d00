WITH current_lines AS (
    FROM order_items_raw QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
), current_orders AS (
    FROM orders_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
), valued AS (
    SELECT order_id, order_item_id, order_timestamp::DATE AS order_date, customer_id, store_id, product_id, quantity,
        quantity * unit_price::DECIMAL(20, 2) - discount_amount AS net_amount,
        (total_order_amount::DECIMAL(20, 2) * 100)::HUGEINT AS cents
    FROM current_orders LEFT JOIN current_lines USING (order_id)
), weighted AS (
    SELECT *,
        if(max(abs(net_amount)) OVER (PARTITION BY order_id) > 0, coalesce(abs(net_amount) * 100, 0), 1)::HUGEINT
            AS weight
    FROM valued
), running AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id) AS so_far,
        sum(weight) OVER (PARTITION BY order_id) AS whole
    FROM weighted
)
SELECT * EXCLUDE (cents, weight, so_far, whole),
    (sign(cents) * ((2 * abs(cents) * so_far + whole) // (2 * whole)
        - (2 * abs(cents) * (so_far - weight) + whole) // (2 * whole)))::DECIMAL(30, 0) * 0.01 AS allocated_amount
FROM running
