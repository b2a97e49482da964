FROM customers_repeats
UNION ALL FROM stores_repeats
UNION ALL FROM products_repeats
UNION ALL FROM employees_repeats
UNION ALL FROM orders_repeats
UNION ALL FROM order_items_repeats
