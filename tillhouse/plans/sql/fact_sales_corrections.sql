WITH statuses AS (
    SELECT order_id, new_status FROM order_corrections
    WHERE new_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY requested_at DESC, correction_id DESC) = 1
),
amounts AS (
    SELECT order_id, new_amount FROM order_corrections
    WHERE new_amount IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY requested_at DESC, correction_id DESC) = 1
)
SELECT order_id, order_timestamp, coalesce(new_status, raw.order_status) AS order_status,
    coalesce(new_amount, raw.total_order_amount) AS total_order_amount,
    coalesce(new_status, raw.order_status) IS DISTINCT FROM raw.order_status
        OR coalesce(new_amount, raw.total_order_amount) IS DISTINCT FROM raw.total_order_amount AS changed
FROM orders_raw AS raw LEFT JOIN statuses USING (order_id) LEFT JOIN amounts USING (order_id)
