WITH RECURSIVE lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
members AS (
    SELECT DISTINCT order_id, product_id FROM lines
    WHERE quantity > 0 AND order_id IS NOT NULL AND product_id IS NOT NULL
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM members
),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, a.support AS with_a, b.support AS with_b,
        count(*) AS baskets
    FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY ALL
    HAVING count(*) >= 5
),
linked AS (
    SELECT unnest([product_a, product_b]) AS one, unnest([product_b, product_a]) AS other
    FROM pairs
    WHERE 20 * baskets >= with_a + with_b - baskets
),
reached (product_id, relative) AS (
    SELECT DISTINCT product_id, product_id FROM members
    UNION
    SELECT product_id, other FROM reached JOIN linked ON one = relative
)
SELECT product_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_size,
    (SELECT count(*) FROM linked WHERE one = product_id) AS links
FROM (SELECT product_id, min(relative) AS family_id FROM reached GROUP BY ALL)
