SELECT DISTINCT order_id, store_id, order_timestamp, payment_method, order_status, total_amount,
       COLUMNS('^order_(created|updated|is|processed)_'), obt_b_processed_at,
       COLUMNS('^store_(name|city|province|country|created|updated|is_|processed)')
FROM business_rows
