-- The status and contents of the daily job's thirteen tables after each run.
WITH gated AS (
    SELECT run_no, run_date, run_no NOT IN (SELECT run_no FROM silver_grades WHERE failed) AS passed FROM runs
), built AS (
    SELECT *, max(run_no) FILTER (passed) OVER (ORDER BY run_no) AS last_built FROM gated
), history_rows(table_name, daily, run_no, id, valid_to) AS (
    SELECT 'dim_customers', daily, run_no, customer_id, valid_to FROM customers_versions
    UNION ALL SELECT 'dim_employees', daily, run_no, employee_id, valid_to FROM employee_version_rows
    UNION ALL SELECT 'dim_orders', daily, run_no, order_id, valid_to FROM order_version_rows
    UNION ALL SELECT 'dim_products', daily, run_no, product_id, valid_to FROM products_versions
    UNION ALL SELECT 'dim_stores', daily, run_no, store_id, valid_to FROM stores_versions
), filled AS (
    SELECT run_no, table_name, CASE WHEN failed THEN 'error' END AS finding, row_count, key_count, 0 AS closed_at_end
    FROM silver_grades
    UNION ALL
    SELECT b.run_no, unnest(['obt_biz', 'fact_orders']),
           unnest([CASE WHEN bool_or(order_item_id IS NULL OR product_id IS NULL OR store_id IS NULL
                                     OR employee_id IS NULL OR customer_id IS NULL) THEN 'warn' END, NULL]),
           count(*), count(DISTINCT order_id), 0
    FROM built b JOIN wide_keys k ON k.daily AND k.run_no = b.last_built
    GROUP BY b.run_no
    UNION ALL
    SELECT b.run_no, table_name, NULL, count(*), count(DISTINCT id), count(*) FILTER (valid_to < '9999-12-31')
    FROM built b JOIN history_rows h ON h.daily AND h.run_no <= b.run_no
    GROUP BY b.run_no, table_name
), listed AS (
    SELECT *, unnest(['customers_tech', 'stores_tech', 'products_tech', 'employees_tech', 'orders_tech',
                      'order_items_tech', 'obt_biz', 'dim_customers', 'dim_employees', 'dim_orders',
                      'dim_products', 'dim_stores', 'fact_orders']) AS table_name
    FROM built
)
SELECT run_no, run_date, table_name,
       CASE WHEN passed OR table_name LIKE '%tech' THEN coalesce(finding, 'ok') ELSE 'skipped' END AS status,
       coalesce(row_count, 0) AS row_count, coalesce(key_count, 0) AS key_count,
       coalesce(closed_at_end, 0) AS closed_at_end
FROM listed LEFT JOIN filled USING (run_no, table_name)
