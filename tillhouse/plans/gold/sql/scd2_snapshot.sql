SELECT * FROM order_items_history
