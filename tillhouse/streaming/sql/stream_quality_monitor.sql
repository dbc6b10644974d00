SELECT ingestion_date::DATE AS load_date, source_system, count(*) AS row_count,
    count(*) FILTER (total_order_amount < 0) AS negative_rows,
    count(*) FILTER (customer_id IS NULL OR store_id IS NULL OR order_timestamp IS NULL OR total_order_amount IS NULL)
        AS incomplete_rows,
    count(*) FILTER (ingestion_date > order_timestamp + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (order_timestamp > ingestion_date) AS future_rows,
    coalesce(sum(total_order_amount), 0) AS total_amount
FROM orders_raw
GROUP BY ALL
