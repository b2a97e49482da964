SELECT order_item_id, quantity, line_amount, o.order_id, order_timestamp, order_status,
       p.product_id, product_name, category, c.customer_id, c.city AS customer_city,
       s.store_id, store_name, s.city AS store_city
FROM current_order_items l
LEFT JOIN current_orders o ON o.order_id = l.order_id
LEFT JOIN current_products p ON p.product_id = l.product_id
LEFT JOIN current_customers c ON c.customer_id = o.customer_id
LEFT JOIN current_stores s ON s.store_id = o.store_id
