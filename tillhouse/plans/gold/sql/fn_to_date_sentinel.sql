SELECT order_id, updated_timestamp AS valid_from, '9999-12-31 00:00:00' AS valid_to FROM current_orders
