SELECT DISTINCT order_id,
       order_item_id, quantity, unit_price, line_amount, COLUMNS('^order_item_(created|updated|is|processed)_'),
       product_id, product_name, category, brand, price, COLUMNS('^product_(created|updated|is|processed)_')
FROM business_rows
