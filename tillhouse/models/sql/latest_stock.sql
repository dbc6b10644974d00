SELECT product_id, store_id, inventory_event_id, inventory_date AS inventory_timestamp, stock_level AS current_stock
FROM inventory_raw
QUALIFY row_number() OVER (
    PARTITION BY product_id, store_id
    ORDER BY inventory_date DESC NULLS LAST, inventory_event_id DESC, ingestion_date DESC
) = 1
