SELECT delivery_date, f[1]::BIGINT AS order_item_id, f[2]::BIGINT AS order_id, f[3]::BIGINT AS product_id,
       f[4]::BIGINT AS quantity, f[5]::DECIMAL(10,2) AS unit_price, f[6]::DECIMAL(12,2) AS line_amount,
       f[7]::TIMESTAMP AS created_timestamp, f[8]::TIMESTAMP AS updated_timestamp, f[9] AS is_active
FROM csv_good WHERE source_table = 'order_items'
