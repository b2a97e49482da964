-- The current lines whose order exists, with that order's store, customer and time.
SELECT l.*, store_id, customer_id, order_timestamp FROM current_order_items l JOIN current_orders USING (order_id)
