WITH windowed AS (
    SELECT *, (order_timestamp::DATE - unnest(range(7))::INTEGER)::TIMESTAMP AS window_start
    FROM orders_raw
    WHERE ingestion_date BETWEEN order_timestamp AND order_timestamp + INTERVAL 72 HOUR
)
SELECT store_id, window_start, window_start + INTERVAL 7 DAY AS window_end, count(*) AS order_rows,
    coalesce(sum(total_order_amount), 0) AS revenue
FROM windowed
GROUP BY ALL
