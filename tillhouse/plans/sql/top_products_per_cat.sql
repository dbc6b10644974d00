WITH sold AS (
    SELECT product_id, category, sum(quantity)::BIGINT AS total_quantity_sold, sum(unit_price) AS total_amount
    FROM order_items_raw JOIN products_raw USING (product_id)
    GROUP BY ALL
)
SELECT *,
    row_number() OVER (PARTITION BY category ORDER BY total_quantity_sold DESC NULLS LAST, product_id) AS product_rank
FROM sold
