SELECT order_id, count(*) AS line_count, sum(quantity * unit_price::DECIMAL(38, 2) - discount_amount) AS order_total
FROM order_items_raw
GROUP BY order_id
