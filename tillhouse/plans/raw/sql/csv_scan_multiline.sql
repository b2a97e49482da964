SELECT delivery_date, f[1]::BIGINT AS customer_id, f[2] AS first_name, f[3] AS last_name, f[4] AS email, f[5] AS phone,
       f[6] AS city, f[7] AS province, f[8] AS country,
       f[9]::TIMESTAMP AS created_timestamp, f[10]::TIMESTAMP AS updated_timestamp, f[11] AS is_active
FROM csv_good WHERE source_table = 'customers'
