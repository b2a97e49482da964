SELECT * FROM current_order_items
JOIN (SELECT order_item_id, count(DISTINCT change_id) AS change_count FROM bronze_order_items GROUP BY ALL)
USING (order_item_id)
