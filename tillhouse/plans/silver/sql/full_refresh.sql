FROM customers_recovered
UNION ALL FROM stores_recovered
UNION ALL FROM products_recovered
UNION ALL FROM employees_recovered
UNION ALL FROM orders_recovered
UNION ALL FROM order_items_recovered
