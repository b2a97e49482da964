SELECT 'silver_tech' AS namespace_name, 'orders' AS table_name, count(*) AS row_count, 12 AS column_count
FROM current_orders
UNION ALL SELECT 'silver_tech', 'order_items', count(*), 11 FROM current_order_items
UNION ALL SELECT 'gold', 'products', count(*), 10 FROM current_products
UNION ALL SELECT 'sandbox', 'customers', count(*), 13 FROM current_customers
