-- The current rows that break a business rule.
SELECT 'positive_price' AS rule_name, 'products' AS source_table, product_id AS key_value, change_id
FROM current_products WHERE price <= 0
UNION ALL
SELECT 'positive_quantity', 'order_items', order_item_id, change_id FROM current_order_items WHERE quantity <= 0
UNION ALL
SELECT 'line_arithmetic', 'order_items', order_item_id, change_id
FROM current_order_items WHERE line_amount <> quantity::DECIMAL(20,0) * unit_price
UNION ALL
SELECT 'total_not_negative', 'orders', order_id, change_id FROM current_orders WHERE total_amount < 0
