WITH current_customers AS (
    FROM customers_raw QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY ingestion_date DESC) = 1
), current_products AS (
    FROM products_raw QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY ingestion_date DESC) = 1
), current_stores AS (
    FROM stores_raw QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY ingestion_date DESC) = 1
), current_staff AS (
    FROM employees_raw QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY ingestion_date DESC) = 1
), current_lines AS (
    FROM order_items_raw QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_date DESC) = 1
), current_orders AS (
    FROM orders_raw QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_date DESC) = 1
), current_readings AS (
    FROM inventory_raw QUALIFY row_number() OVER (PARTITION BY inventory_event_id ORDER BY ingestion_date DESC) = 1
), kept_lines AS (
    FROM current_lines SEMI JOIN current_orders USING (order_id)
), labels (table_name, id, label, given) AS (
    SELECT 'dim_customers', customer_id, 1, region FROM current_customers
    UNION ALL SELECT 'dim_products', product_id, unnest([1, 2]), unnest([category, brand]) FROM current_products
    UNION ALL SELECT 'dim_stores', store_id, unnest([1, 2]), unnest([city, country]) FROM current_stores
    UNION ALL SELECT 'dim_employees', employee_id, 1, department FROM current_staff
    UNION ALL SELECT 'fact_sales', order_id, unnest([1, 2]), unnest([order_status, payment_method]) FROM current_orders
    UNION ALL SELECT 'fact_inventory', inventory_event_id, 1, inventory_movement FROM current_readings
), spellings AS (
    SELECT *, nullif(trim(given, ' '), '') AS spelling,
        translate(spelling, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded,
        count(*) OVER (PARTITION BY table_name, label, trim(given, ' ')) AS uses
    FROM labels
), respelled AS (
    FROM spellings
    QUALIFY given IS DISTINCT FROM first(spelling) OVER (
        PARTITION BY table_name, label, folded ORDER BY uses DESC, spelling
    )
), placeholders (table_name, id) AS (
    SELECT 'dim_customers', customer_id FROM current_orders ANTI JOIN current_customers USING (customer_id)
    UNION SELECT 'dim_products', product_id FROM kept_lines ANTI JOIN current_products USING (product_id)
    UNION SELECT 'dim_products', product_id FROM current_readings ANTI JOIN current_products USING (product_id)
    UNION SELECT 'dim_stores', store_id FROM current_orders ANTI JOIN current_stores USING (store_id)
    UNION SELECT 'dim_stores', store_id FROM current_staff ANTI JOIN current_stores USING (store_id)
    UNION SELECT 'dim_stores', store_id FROM current_readings ANTI JOIN current_stores USING (store_id)
), sizes (table_name, raw_rows, ids) AS (
    SELECT 'dim_customers', count(*), count(DISTINCT customer_id) FROM customers_raw
    UNION ALL SELECT 'dim_products', count(*), count(DISTINCT product_id) FROM products_raw
    UNION ALL SELECT 'dim_stores', count(*), count(DISTINCT store_id) FROM stores_raw
    UNION ALL SELECT 'dim_employees', count(*), count(DISTINCT employee_id) FROM employees_raw
    UNION ALL SELECT 'dim_order_items', count(*), count(DISTINCT order_item_id) FROM order_items_raw
    UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT order_id) FROM orders_raw
    UNION ALL SELECT 'fact_inventory', count(*), count(DISTINCT inventory_event_id) FROM inventory_raw
)
SELECT table_name, raw_rows - ids AS dropped_rows,
    if(table_name = 'dim_order_items', ids - (SELECT count(*) FROM kept_lines), 0) AS quarantined_rows,
    (SELECT count(DISTINCT id) FROM respelled WHERE table_name = sizes.table_name) AS respelled_rows,
    coalesce(placeholders, 0) AS placeholder_rows,
    placeholder_rows + if(table_name = 'dim_order_items', (SELECT count(*) FROM kept_lines), ids) AS stored_rows
FROM sizes LEFT JOIN (SELECT table_name, count(id) AS placeholders FROM placeholders GROUP BY ALL) USING (table_name)
