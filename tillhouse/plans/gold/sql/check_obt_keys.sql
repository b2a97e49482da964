SELECT order_id, order_item_id, product_id, store_id, employee_id, customer_id
FROM business_rows
WHERE list_count([order_id, order_item_id, product_id, store_id, employee_id, customer_id]) < 6
