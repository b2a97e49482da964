WITH held(table_name, customer_id, personal) AS (
    SELECT 'bronze_customers', customer_id, [first_name, last_name, email, phone] FROM bronze_customers
    UNION ALL
    SELECT 'customers_tech', customer_id, [first_name, last_name, email, phone]
    FROM merged_customers WHERE run_no = 3 AND NOT screened
    UNION ALL
    SELECT 'obt_biz', customer_id, [customer_first_name, customer_last_name, customer_email, customer_phone]
    FROM business_rows
    UNION ALL
    SELECT 'dim_customers', customer_id, [first_name, last_name, email, phone] FROM customers_versions WHERE NOT daily
)
SELECT table_name, customer_id, coalesce(lower(trim(is_active, ' ')) = 'n', false) AS erased, count(*) AS row_count,
       sum(list_count(personal))::BIGINT AS values_before, if(erased, 0, values_before) AS values_after
FROM held JOIN current_customers USING (customer_id)
GROUP BY table_name, customer_id, is_active
