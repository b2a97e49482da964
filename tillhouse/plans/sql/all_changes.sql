-- The six feeds in one table, with the columns that they share.
SELECT 'customers' AS source_table, customer_id AS key_value, updated_timestamp, change_id, load_date
FROM bronze_customers
UNION ALL
SELECT 'stores' AS source_table, store_id AS key_value, updated_timestamp, change_id, load_date
FROM bronze_stores
UNION ALL
SELECT 'products' AS source_table, product_id AS key_value, updated_timestamp, change_id, load_date
FROM bronze_products
UNION ALL
SELECT 'employees' AS source_table, employee_id AS key_value, updated_timestamp, change_id, load_date
FROM bronze_employees
UNION ALL
SELECT 'orders' AS source_table, order_id AS key_value, updated_timestamp, change_id, load_date
FROM bronze_orders
UNION ALL
SELECT 'order_items' AS source_table, order_item_id AS key_value, updated_timestamp, change_id, load_date
FROM bronze_order_items
