SELECT DISTINCT order_id, order_item_id, product_id, store_id, customer_id, order_timestamp::DATE AS order_date,
       quantity, unit_price, line_amount
FROM business_rows
