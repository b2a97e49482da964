SELECT *, count(*) AS copies
FROM (
    SELECT 'customers', 'customer_id', change_id, load_date, updated_timestamp
    FROM bronze_customers WHERE customer_id IS NULL
    UNION ALL
    SELECT 'stores', 'store_id', change_id, load_date, updated_timestamp
    FROM bronze_stores WHERE store_id IS NULL
    UNION ALL
    SELECT 'products', 'product_id', change_id, load_date, updated_timestamp
    FROM bronze_products WHERE product_id IS NULL
    UNION ALL
    SELECT 'employees', 'employee_id', change_id, load_date, updated_timestamp
    FROM bronze_employees WHERE employee_id IS NULL
    UNION ALL
    SELECT 'orders', 'order_id', change_id, load_date, updated_timestamp
    FROM bronze_orders WHERE order_id IS NULL
    UNION ALL
    SELECT 'order_items', 'order_item_id', change_id, load_date, updated_timestamp
    FROM bronze_order_items WHERE order_item_id IS NULL
    UNION ALL
    SELECT 'orders', 'customer_id', change_id, load_date, updated_timestamp
    FROM bronze_orders WHERE customer_id IS NULL
    UNION ALL
    SELECT 'orders', 'store_id', change_id, load_date, updated_timestamp
    FROM bronze_orders WHERE store_id IS NULL
    UNION ALL
    SELECT 'order_items', 'order_id', change_id, load_date, updated_timestamp
    FROM bronze_order_items WHERE order_id IS NULL
    UNION ALL
    SELECT 'order_items', 'product_id', change_id, load_date, updated_timestamp
    FROM bronze_order_items WHERE product_id IS NULL
    UNION ALL
    SELECT 'employees', 'store_id', change_id, load_date, updated_timestamp
    FROM bronze_employees WHERE store_id IS NULL
) AS t(source_table, column_name, change_id, load_date, updated_timestamp)
GROUP BY ALL
