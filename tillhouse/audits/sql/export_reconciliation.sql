WITH landed(source_table, key_value, change_id, load_date, created, updated, is_active, own) AS (
    SELECT 'customers', customer_id, change_id, load_date, created_timestamp, updated_timestamp, is_active,
           [customer_id::TEXT, first_name, last_name, email, phone, city, province, country]
    FROM bronze_customers
    UNION ALL
    SELECT 'stores', store_id, change_id, load_date, created_timestamp, updated_timestamp, is_active,
           [store_id::TEXT, store_name, city, province, country]
    FROM bronze_stores
    UNION ALL
    SELECT 'products', product_id, change_id, load_date, created_timestamp, updated_timestamp, is_active,
           [product_id::TEXT, product_name, category, brand, price::TEXT]
    FROM bronze_products
    UNION ALL
    SELECT 'employees', employee_id, change_id, load_date, created_timestamp, updated_timestamp, is_active,
           [employee_id::TEXT, store_id::TEXT, first_name, last_name, email, job_title, salary::TEXT]
    FROM bronze_employees
    UNION ALL
    SELECT 'orders', order_id, change_id, load_date, created_timestamp, updated_timestamp, is_active,
           [order_id::TEXT, customer_id::TEXT, store_id::TEXT, order_timestamp::TEXT, payment_method, order_status,
            total_amount::TEXT]
    FROM bronze_orders
    UNION ALL
    SELECT 'order_items', order_item_id, change_id, load_date, created_timestamp, updated_timestamp, is_active,
           [order_item_id::TEXT, order_id::TEXT, product_id::TEXT, quantity::TEXT, unit_price::TEXT,
            line_amount::TEXT]
    FROM bronze_order_items
), known AS (
    SELECT delivery_date, source_table, key_value,
           [nullif(cell, '') FOR cell IN own || [created::TEXT, updated::TEXT, is_active]] AS ours
    FROM landed JOIN csv_deliveries USING (source_table)
    WHERE file_count > 0 AND load_date <= delivery_date AND key_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivery_date, source_table, key_value ORDER BY updated DESC NULLS LAST, change_id DESC) = 1
), typed AS (
    SELECT DISTINCT delivery_date, source_table, f[1]::BIGINT AS key_value, declarations,
           [if(regexp_matches(declarations[i], ':(price|amount)'), try_cast(f[i] AS DECIMAL(12,2))::TEXT,
               if(declarations[i] LIKE '%:int', try_cast(f[i] AS BIGINT)::TEXT, f[i]))
            FOR i IN range(1, len(f) + 1)] AS theirs
    FROM csv_good WHERE f[1] IS NOT NULL
), exported AS (
    SELECT delivery_date, source_table, key_value, declarations, any_value(theirs) AS theirs, count(*) AS variants
    FROM typed GROUP BY ALL
)
SELECT delivery_date, source_table, key_value,
       CASE WHEN variants > 1 THEN 'ambiguous'
            WHEN ours IS NULL THEN 'only_in_export'
            WHEN theirs IS NULL THEN 'only_in_bronze'
            WHEN coalesce(ours[-2], '') < coalesce(theirs[-2], '') THEN 'bronze_behind'
            WHEN coalesce(ours[-2], '') > coalesce(theirs[-2], '') THEN 'bronze_ahead'
            WHEN ours IS DISTINCT FROM theirs THEN 'differs' END AS finding,
       if(variants = 1 AND ours IS NOT NULL,
          array_to_string([split_part(declarations[i], ':', 1)
                           FOR i IN range(1, len(ours) + 1) IF ours[i] IS DISTINCT FROM theirs[i]], ','),
          NULL) AS differing_columns
FROM exported FULL JOIN known USING (delivery_date, source_table, key_value)
WHERE finding IS NOT NULL
