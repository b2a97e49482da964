SELECT o.order_id, order_item_id, p.product_id, store_id, c.customer_id, order_timestamp::DATE AS order_date,
       quantity, unit_price, line_amount
FROM undeleted_orders o
JOIN undeleted_order_items l ON l.order_id = o.order_id
LEFT JOIN undeleted_products p ON p.product_id = l.product_id
LEFT JOIN undeleted_customers c ON c.customer_id = o.customer_id
