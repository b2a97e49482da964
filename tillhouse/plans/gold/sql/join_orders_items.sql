SELECT DISTINCT order_id, store_id, order_timestamp, payment_method, order_status, total_amount,
       COLUMNS('^order_(created|updated|is|processed)_'), obt_b_processed_at,
       order_item_id, quantity, unit_price, line_amount, COLUMNS('^order_item_(created|updated|is|processed)_')
FROM business_rows
