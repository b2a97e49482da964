-- The wide table over freshly built silver.
SELECT o.order_id, o.store_id, o.order_timestamp, o.payment_method, o.order_status, o.total_amount,
       o.created_timestamp AS order_created_timestamp, o.updated_timestamp AS order_updated_timestamp,
       o.is_active AS order_is_active, o.processed_at AS order_processed_at, o.processed_at AS obt_b_processed_at,
       c.customer_id, c.first_name AS customer_first_name, c.last_name AS customer_last_name,
       c.email AS customer_email, c.phone AS customer_phone, c.city AS customer_city, c.province AS customer_province,
       c.country AS customer_country, c.created_timestamp AS customer_created_timestamp,
       c.updated_timestamp AS customer_updated_timestamp, c.is_active AS customer_is_active,
       c.processed_at AS customer_processed_at, l.order_item_id, l.quantity, l.unit_price, l.line_amount,
       l.created_timestamp AS order_item_created_timestamp, l.updated_timestamp AS order_item_updated_timestamp,
       l.is_active AS order_item_is_active, l.processed_at AS order_item_processed_at, p.product_id, p.product_name,
       p.category, p.brand, p.price, p.created_timestamp AS product_created_timestamp,
       p.updated_timestamp AS product_updated_timestamp, p.is_active AS product_is_active,
       p.processed_at AS product_processed_at, e.employee_id, e.first_name AS employee_first_name,
       e.last_name AS employee_last_name, e.email AS employee_email, e.job_title, e.salary,
       e.created_timestamp AS employee_created_timestamp, e.updated_timestamp AS employee_updated_timestamp,
       e.is_active AS employee_is_active, e.processed_at AS employee_processed_at, s.store_name, s.city AS store_city,
       s.province AS store_province, s.country AS store_country, s.created_timestamp AS store_created_timestamp,
       s.updated_timestamp AS store_updated_timestamp, s.is_active AS store_is_active,
       s.processed_at AS store_processed_at
FROM rebuilt_orders o
LEFT JOIN rebuilt_customers c ON c.customer_id = o.customer_id
LEFT JOIN rebuilt_order_items l ON l.order_id = o.order_id AND order_item_id IS NOT NULL
LEFT JOIN rebuilt_products p ON p.product_id = l.product_id
LEFT JOIN rebuilt_employees e ON e.store_id = o.store_id AND employee_id IS NOT NULL
LEFT JOIN rebuilt_stores s ON s.store_id = o.store_id
WHERE o.order_id IS NOT NULL
