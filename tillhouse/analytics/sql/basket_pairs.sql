WITH lines AS (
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
)
SELECT product_a, product_b, baskets, baskets / with_a AS confidence_a_to_b, baskets / with_b AS confidence_b_to_a,
    baskets * (SELECT count(DISTINCT order_id) FROM members) / (with_a * with_b) AS lift
FROM pairs
