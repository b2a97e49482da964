-- The typed orders of each delivery in which none of them is bad.
SELECT delivery_date, f[1]::BIGINT AS order_id, f[2]::BIGINT AS customer_id, f[3]::BIGINT AS store_id,
       f[4]::TIMESTAMP AS order_timestamp, f[5] AS payment_method, f[6] AS order_status,
       f[7]::DECIMAL(12,2) AS total_amount,
       f[8]::TIMESTAMP AS created_timestamp, f[9]::TIMESTAMP AS updated_timestamp, f[10] AS is_active
FROM csv_good JOIN csv_deliveries USING (delivery_date, source_table)
WHERE source_table = 'orders' AND bad_count = 0
