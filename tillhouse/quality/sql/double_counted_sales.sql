WITH labelled AS (
    SELECT date_trunc('month', order_timestamp)::DATE AS sales_month, coalesce(total_order_amount, 0) AS amount,
        CASE
            WHEN row_number() OVER (PARTITION BY order_id, ingestion_date) > 1 THEN 'repeat'
            WHEN ingestion_date < max(ingestion_date) OVER (PARTITION BY order_id) THEN 'superseded'
            ELSE 'current'
        END AS kind
    FROM orders_raw
)
SELECT sales_month, sum(amount) AS reported_sales,
    coalesce(sum(amount) FILTER (kind = 'repeat'), 0) AS repeated_sales,
    coalesce(sum(amount) FILTER (kind = 'superseded'), 0) AS superseded_sales,
    coalesce(sum(amount) FILTER (kind = 'current'), 0) AS current_sales,
    (repeated_sales + superseded_sales)::DOUBLE / nullif(current_sales, 0)::DOUBLE AS overstatement
FROM labelled
GROUP BY sales_month
