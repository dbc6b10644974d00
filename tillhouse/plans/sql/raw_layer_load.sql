WITH counted AS (
    SELECT 'customers_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(customer_name) > 100
        OR length(email) > 150
        OR length(region) > 50
        OR length(source_system) > 50
    ) AS rejected_rows FROM customers_raw
    UNION ALL
    SELECT 'products_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(product_name) > 200
        OR length(category) > 100
        OR length(brand) > 100
        OR length(source_system) > 50
    ) AS rejected_rows FROM products_raw
    UNION ALL
    SELECT 'stores_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(store_name) > 150
        OR length(city) > 100
        OR length(country) > 100
        OR length(manager_name) > 100
        OR length(source_system) > 50
    ) AS rejected_rows FROM stores_raw
    UNION ALL
    SELECT 'employees_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(employee_name) > 150
        OR length(department) > 100
        OR length(employment_type) > 50
        OR length(source_system) > 50
    ) AS rejected_rows FROM employees_raw
    UNION ALL
    SELECT 'orders_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(order_status) > 50
        OR length(payment_method) > 50
        OR length(shipping_city) > 100
        OR length(shipping_country) > 100
        OR length(source_system) > 50
    ) AS rejected_rows FROM orders_raw
    UNION ALL
    SELECT 'order_items_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(source_system) > 50
    ) AS rejected_rows FROM order_items_raw
    UNION ALL
    SELECT 'inventory_raw' AS table_name, count(*) AS all_rows, count(*) FILTER (
        length(inventory_movement) > 50
        OR length(source_system) > 50
    ) AS rejected_rows FROM inventory_raw
)
SELECT table_name, all_rows - rejected_rows AS loaded_rows, rejected_rows FROM counted
