WITH plausible AS (
    SELECT DISTINCT inventory_event_id, ingestion_date, product_id, store_id, inventory_date, stock_level
    FROM inventory_raw
    WHERE product_id IS NOT NULL AND store_id IS NOT NULL AND stock_level IS NOT NULL
        AND inventory_date <= ingestion_date
),
accepted AS (
    SELECT * FROM plausible
    QUALIFY inventory_date = max(inventory_date) OVER (
        PARTITION BY product_id, store_id ORDER BY ingestion_date, inventory_date, inventory_event_id
    )
)
SELECT *, CASE WHEN stock_level <= 0 THEN 'out' ELSE 'restocked' END AS alert_type
FROM accepted
WINDOW arrival AS (PARTITION BY product_id, store_id ORDER BY ingestion_date, inventory_date, inventory_event_id)
QUALIFY (stock_level <= 0) <> lag(stock_level <= 0, 1, false) OVER arrival
