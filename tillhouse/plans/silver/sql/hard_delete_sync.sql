WITH listed AS (SELECT order_id FROM live_order_keys WHERE order_id IS NOT NULL)
SELECT order_id, deleted, if(deleted, line_count, 0) AS lines_removed, if(deleted, 0, line_count) AS lines_left
FROM (SELECT order_id, count(order_item_id) AS line_count,
             EXISTS (FROM listed) AND order_id NOT IN (FROM listed) AS deleted
      FROM current_orders LEFT JOIN current_order_items USING (order_id) GROUP BY order_id)
