-- The six source tables.
SELECT unnest(['customers', 'stores', 'products', 'employees', 'orders', 'order_items']) AS source_table
