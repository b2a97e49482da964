-- The six keys of the wide table on each run.
SELECT o.daily, o.run_no, o.order_id, l.order_item_id, p.product_id, o.store_id, e.employee_id, c.customer_id
FROM orders_states o
LEFT JOIN customers_states c ON c.daily = o.daily AND c.run_no = o.run_no AND c.customer_id = o.customer_id
LEFT JOIN order_items_states l ON l.daily = o.daily AND l.run_no = o.run_no AND l.order_id = o.order_id
LEFT JOIN products_states p ON p.daily = o.daily AND p.run_no = o.run_no AND p.product_id = l.product_id
LEFT JOIN employees_states e ON e.daily = o.daily AND e.run_no = o.run_no AND e.store_id = o.store_id
