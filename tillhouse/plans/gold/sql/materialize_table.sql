FROM current_orders
