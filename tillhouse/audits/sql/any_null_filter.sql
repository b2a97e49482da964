SELECT * FROM bronze_order_items WHERE order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL
