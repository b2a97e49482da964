SELECT DISTINCT ON (change_id) * FROM bronze_order_items
