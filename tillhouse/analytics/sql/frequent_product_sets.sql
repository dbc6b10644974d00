WITH lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
members AS (
    SELECT DISTINCT order_id, product_id FROM lines
    WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
),
ones AS (
    SELECT order_id, [product_id] AS items FROM members
),
twos (order_id, items) AS (
    SELECT order_id, list_append(items, product_id) FROM ones JOIN members USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 10
),
threes (order_id, items) AS (
    SELECT order_id, list_append(items, product_id) FROM twos JOIN members USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 10
),
fours (order_id, items) AS (
    SELECT order_id, list_append(items, product_id) FROM threes JOIN members USING (order_id)
    WHERE product_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, product_id) >= 10
)
SELECT items[1] AS product_1, items[2] AS product_2, items[3] AS product_3, items[4] AS product_4,
    len(items) AS set_size, count(*) AS baskets
FROM (FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY ALL
