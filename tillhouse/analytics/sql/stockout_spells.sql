WITH readings AS (
    SELECT * FROM inventory_raw
    QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
),
complete AS (
    SELECT * FROM readings
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND inventory_date IS NOT NULL AND stock_level IS NOT NULL
),
numbered AS (
    SELECT *, row_number() OVER shelf AS place, lead(inventory_date) OVER shelf AS next_date,
        count(*) FILTER (stock_level > 0) OVER shelf AS restocks
    FROM complete
    WHERE inventory_date::DATE <= DATE '2025-06-30'
    WINDOW shelf AS (PARTITION BY product_id, store_id ORDER BY inventory_date, inventory_event_id)
)
SELECT first(inventory_event_id ORDER BY place) AS start_event_id, product_id, store_id,
    min(inventory_date) AS started_at, last(next_date ORDER BY place) AS ended_at, count(*) AS readings,
    coalesce(ended_at::DATE, DATE '2025-06-30') - started_at::DATE AS days_out
FROM numbered
WHERE stock_level <= 0
GROUP BY product_id, store_id, restocks
