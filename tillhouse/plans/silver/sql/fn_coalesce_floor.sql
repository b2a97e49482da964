SELECT order_id, coalesce(updated_timestamp, TIMESTAMP '1900-01-01') AS mark FROM current_orders
