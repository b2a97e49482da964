SELECT 'customers' AS source_table, customer_id AS key_value, is_active, updated_timestamp
FROM current_customers ANTI JOIN business_rows USING (customer_id)
UNION ALL
SELECT 'stores' AS source_table, store_id AS key_value, is_active, updated_timestamp
FROM current_stores ANTI JOIN business_rows USING (store_id)
UNION ALL
SELECT 'products' AS source_table, product_id AS key_value, is_active, updated_timestamp
FROM current_products ANTI JOIN business_rows USING (product_id)
UNION ALL
SELECT 'employees' AS source_table, employee_id AS key_value, is_active, updated_timestamp
FROM current_employees ANTI JOIN business_rows USING (employee_id)
UNION ALL
SELECT 'order_items' AS source_table, order_item_id AS key_value, is_active, updated_timestamp
FROM current_order_items ANTI JOIN business_rows USING (order_item_id)
