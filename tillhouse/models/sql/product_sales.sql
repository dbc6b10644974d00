SELECT product_id, category, sum(quantity)::BIGINT AS total_quantity_sold, sum(unit_price) AS total_amount
FROM order_items_raw JOIN products_raw USING (product_id)
GROUP BY ALL
