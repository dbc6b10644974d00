WITH audited (table_name, column_name, row_count, null_rows, orphan_rows, orphan_keys) AS (
    SELECT 'orders_raw', 'customer_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT customer_id AS id, if(customer_id NOT IN (SELECT customer_id FROM customers_raw), id, NULL) AS orphan
        FROM orders_raw
    )
    UNION ALL
    SELECT 'orders_raw', 'store_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT store_id AS id, if(store_id NOT IN (SELECT store_id FROM stores_raw), id, NULL) AS orphan
        FROM orders_raw
    )
    UNION ALL
    SELECT 'order_items_raw', 'order_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT order_id AS id, if(order_id NOT IN (SELECT order_id FROM orders_raw), id, NULL) AS orphan
        FROM order_items_raw
    )
    UNION ALL
    SELECT 'order_items_raw', 'product_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT product_id AS id, if(product_id NOT IN (SELECT product_id FROM products_raw), id, NULL) AS orphan
        FROM order_items_raw
    )
    UNION ALL
    SELECT 'inventory_raw', 'product_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT product_id AS id, if(product_id NOT IN (SELECT product_id FROM products_raw), id, NULL) AS orphan
        FROM inventory_raw
    )
    UNION ALL
    SELECT 'inventory_raw', 'store_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT store_id AS id, if(store_id NOT IN (SELECT store_id FROM stores_raw), id, NULL) AS orphan
        FROM inventory_raw
    )
    UNION ALL
    SELECT 'employees_raw', 'store_id', count(*), count(*) - count(id), count(orphan), count(DISTINCT orphan)
    FROM (
        SELECT store_id AS id, if(store_id NOT IN (SELECT store_id FROM stores_raw), id, NULL) AS orphan
        FROM employees_raw
    )
)
SELECT * FROM audited
