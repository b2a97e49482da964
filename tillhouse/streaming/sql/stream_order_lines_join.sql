SELECT order_item_id, order_id, product_id, quantity, line_amount, store_id, customer_id, order_timestamp, order_status,
       l.change_id AS line_change_id, o.change_id AS order_change_id
FROM current_order_items l JOIN current_orders o USING (order_id)
