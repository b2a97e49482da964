WITH shown AS (
    FROM wide_keys WHERE NOT daily AND run_no <> 2
), members(table_name, run_no, key_value, part, changed_at) AS (
    SELECT 'dim_customers', run_no, customer_id, NULL::BIGINT, updated_timestamp
    FROM shown LEFT JOIN customers_by_run USING (run_no, customer_id)
    UNION
    SELECT 'dim_employees', run_no, employee_id, shown.store_id, updated_timestamp
    FROM shown LEFT JOIN employees_by_run USING (run_no, employee_id)
    UNION
    SELECT 'dim_orders', run_no, order_id, order_item_id, updated_timestamp
    FROM shown JOIN orders_by_run USING (run_no, order_id)
    UNION
    SELECT 'dim_products', run_no, product_id, NULL, updated_timestamp
    FROM shown LEFT JOIN products_by_run USING (run_no, product_id)
    UNION
    SELECT 'dim_stores', run_no, store_id, NULL, updated_timestamp
    FROM shown LEFT JOIN stores_by_run USING (run_no, store_id)
), opened AS (
    SELECT table_name, key_value, run_no, changed_at, count(*) AS row_count
    FROM members
    GROUP BY table_name, key_value, run_no, changed_at
    WINDOW w AS (PARTITION BY table_name, key_value ORDER BY run_no)
    QUALIFY row_number() OVER w = 1 OR changed_at > lag(changed_at) OVER w
)
SELECT table_name, key_value, changed_at AS valid_from,
       strftime(lead(changed_at, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY table_name, key_value ORDER BY run_no),
                '%Y-%m-%d %H:%M:%S') AS valid_to,
       run_date AS opened_on, row_count
FROM opened JOIN runs USING (run_no)
