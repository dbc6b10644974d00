SELECT inventory_event_id, product_id, store_id, raw.inventory_date::DATE AS inventory_date,
    raw.inventory_date AS inventory_timestamp, stock_level, inventory_movement, source_system
FROM inventory_raw AS raw
