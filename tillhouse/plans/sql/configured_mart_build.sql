WITH lifetime AS (
    SELECT customer_id, count(DISTINCT order_id) AS total_orders, sum(total_order_amount) AS total_spend,
        max(order_timestamp)::DATE AS last_order_date
    FROM orders_raw
    GROUP BY customer_id
),
segmented AS (
    SELECT *, DATE '2025-06-30' - last_order_date AS days_since_last_order,
        CASE WHEN total_spend >= 20000 THEN 'High-Value' WHEN total_spend BETWEEN 5000 AND 19999 THEN 'Medium-Value'
            WHEN total_spend < 5000 THEN 'Low-Value' ELSE 'Unknown' END AS customer_segment
    FROM lifetime
),
scored AS (
    SELECT *,
        ntile(10) OVER (ORDER BY days_since_last_order NULLS LAST, customer_id NULLS LAST) AS recency_score,
        ntile(10) OVER (ORDER BY total_orders DESC NULLS LAST, customer_id NULLS LAST) AS frequency_score,
        ntile(10) OVER (ORDER BY total_spend DESC NULLS LAST, customer_id NULLS LAST) AS monetary_score
    FROM segmented
),
stock AS (
    SELECT product_id, store_id, inventory_event_id, inventory_date AS inventory_timestamp, stock_level AS current_stock
    FROM inventory_raw
    QUALIFY row_number() OVER (
        PARTITION BY product_id, store_id
        ORDER BY inventory_date DESC NULLS LAST, inventory_event_id DESC, ingestion_date DESC
    ) = 1
),
pace AS (
    SELECT product_id, store_id, sum(quantity)::BIGINT AS units
    FROM order_items_raw JOIN orders_raw USING (order_id)
    WHERE order_timestamp >= TIMESTAMP '2025-04-01'
    GROUP BY ALL
),
paced AS (
    SELECT product_id, store_id, current_stock, coalesce(units, 0) AS units
    FROM stock LEFT JOIN pace USING (product_id, store_id)
),
supply AS (
    SELECT product_id, store_id, product_name, category, current_stock, units AS units_sold_90d,
        sign(current_stock) * sign(units) * ((abs(current_stock::BIGINT) * 1800 + abs(units))
            // nullif(2 * abs(units), 0)) * 0.1 AS days_of_supply
    FROM paced LEFT JOIN products_raw USING (product_id)
),
labels AS (
    SELECT unnest(['customer_segment', 'recency_score', 'frequency_score', 'monetary_score', 'rfm']) AS column_name,
        unnest([customer_segment] || [
            recency_score, frequency_score, monetary_score, (recency_score + frequency_score + monetary_score) // 3
        ]::VARCHAR[]) AS label,
        total_spend AS amount
    FROM scored
    UNION ALL
    SELECT 'stock_status',
        CASE WHEN units_sold_90d = 0 THEN 'Dead Stock' WHEN days_of_supply IS NULL THEN 'No Recent Sales'
            WHEN days_of_supply < 14 THEN 'Stockout Risk' WHEN days_of_supply < 60 THEN 'Healthy'
            ELSE 'Overstocked' END,
        current_stock
    FROM supply
)
SELECT column_name, label, count(*) AS row_count, coalesce(sum(amount), 0) AS total FROM labels GROUP BY ALL
