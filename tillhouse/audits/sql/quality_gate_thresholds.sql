WITH outcomes(load_date, check_name, failed) AS (
    SELECT load_date, 'order_key', order_id IS NULL FROM bronze_orders
    UNION ALL SELECT load_date, 'order_customer', customer_id IS NULL FROM bronze_orders
    UNION ALL SELECT load_date, 'line_quantity', quantity <= 0 FROM bronze_order_items
    UNION ALL SELECT load_date, 'line_product', product_id IS NULL FROM bronze_order_items
), limits AS (
    SELECT load_date, unnest(['order_key', 'order_customer', 'line_quantity', 'line_product']) AS check_name,
           unnest([0, 0, 2, 0]) AS warn_above, unnest([0, 10, 20, NULL]) AS error_above
    FROM (SELECT DISTINCT load_date FROM outcomes)
), graded AS (
    SELECT load_date, check_name, count(*) FILTER (failed) AS failures,
           CASE WHEN failures > error_above THEN 'error'
                WHEN failures > warn_above THEN 'warn' ELSE 'pass' END AS status
    FROM limits LEFT JOIN outcomes USING (load_date, check_name)
    GROUP BY load_date, check_name, warn_above, error_above
)
SELECT *, bool_and(status <> 'error') OVER (PARTITION BY load_date) AS may_proceed FROM graded
