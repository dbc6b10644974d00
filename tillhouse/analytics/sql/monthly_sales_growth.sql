WITH months AS (
    SELECT store_id, date_trunc('month', order_timestamp) AS start, coalesce(sum(total_order_amount), 0) AS revenue
    FROM orders_raw
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT store_id, year(start) AS year, month(start) AS month, revenue,
    (
        SELECT (m.revenue - revenue)::DOUBLE / revenue::DOUBLE FROM months
        WHERE store_id IS NOT DISTINCT FROM m.store_id AND start = m.start - INTERVAL 1 MONTH AND revenue > 0
    ) AS month_growth,
    (
        SELECT (m.revenue - revenue)::DOUBLE / revenue::DOUBLE FROM months
        WHERE store_id IS NOT DISTINCT FROM m.store_id AND start = m.start - INTERVAL 12 MONTH AND revenue > 0
    ) AS year_growth,
    sum(revenue) OVER (PARTITION BY store_id, year(start) ORDER BY start) AS ytd_revenue
FROM months AS m
