WITH declared (table_name, column_name, is_text) AS (
    SELECT 'orders_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE orders_raw)
    UNION ALL SELECT 'order_items_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE order_items_raw)
    UNION ALL SELECT 'products_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE products_raw)
    UNION ALL SELECT 'customers_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE customers_raw)
    UNION ALL SELECT 'stores_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE stores_raw)
    UNION ALL SELECT 'employees_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE employees_raw)
    UNION ALL SELECT 'inventory_raw', column_name, column_type = 'VARCHAR' FROM (DESCRIBE inventory_raw)
),
cells (table_name, column_name, value) AS (
    SELECT 'orders_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM orders_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM order_items_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM products_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stores_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stores_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'employees_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM employees_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'inventory_raw', * FROM (SELECT COLUMNS(*)::VARCHAR FROM inventory_raw)
        UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS row_count,
    coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count, count(value) AS distinct_count,
    coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
    CASE WHEN is_text THEN coalesce(sum(n) FILTER (replace(value, ' ', '') = ''), 0)::BIGINT END AS blank_count,
    CASE WHEN is_text THEN max(length(value)) END AS max_length
FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM cells GROUP BY ALL) USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
