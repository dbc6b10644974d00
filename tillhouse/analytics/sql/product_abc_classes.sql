WITH lines AS (
    SELECT * FROM order_items_raw
    QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
),
earners AS (
    SELECT product_id, sum(quantity * unit_price::DECIMAL(38, 2) - discount_amount) AS net_revenue
    FROM lines
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING net_revenue > 0
),
ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(net_revenue) OVER best AS so_far,
        sum(net_revenue) OVER () AS whole
    FROM earners
    WINDOW best AS (ORDER BY net_revenue DESC, product_id)
)
SELECT product_id, net_revenue, revenue_rank, so_far::DOUBLE / whole::DOUBLE AS cumulative_share,
    CASE WHEN so_far - net_revenue < 0.8 * whole THEN 'A' WHEN so_far - net_revenue < 0.95 * whole THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
