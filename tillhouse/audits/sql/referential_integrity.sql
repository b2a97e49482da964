SELECT source_table, column_name, missing_value, count(*) AS row_count, min(own_key) AS first_key
FROM (
    SELECT 'orders', 'customer_id', customer_id, order_id
    FROM current_orders ANTI JOIN current_customers USING (customer_id)
    UNION ALL
    SELECT 'orders', 'store_id', store_id, order_id
    FROM current_orders ANTI JOIN current_stores USING (store_id)
    UNION ALL
    SELECT 'order_items', 'order_id', order_id, order_item_id
    FROM current_order_items ANTI JOIN current_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'product_id', product_id, order_item_id
    FROM current_order_items ANTI JOIN current_products USING (product_id)
    UNION ALL
    SELECT 'employees', 'store_id', store_id, employee_id
    FROM current_employees ANTI JOIN current_stores USING (store_id)
) AS t(source_table, column_name, missing_value, own_key)
WHERE missing_value IS NOT NULL
GROUP BY ALL
