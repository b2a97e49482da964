WITH members AS (
    SELECT 'customer' AS entity, customer_id AS id, valid_from, valid_to FROM customers_versions WHERE NOT daily
    UNION ALL SELECT 'employee', employee_id, valid_from, valid_to FROM employees_versions WHERE NOT daily
    UNION ALL SELECT 'order', order_id, valid_from, valid_to FROM orders_versions WHERE NOT daily
    UNION ALL SELECT 'product', product_id, valid_from, valid_to FROM products_versions WHERE NOT daily
    UNION ALL SELECT 'store', store_id, valid_from, valid_to FROM stores_versions WHERE NOT daily
    UNION ALL SELECT 'order_item', order_item_id, valid_from, valid_to FROM order_version_rows WHERE NOT daily
), named AS (
    SELECT DISTINCT replace(name, '_id', '') AS entity, id
    FROM business_rows
    UNPIVOT (id FOR name IN (customer_id, employee_id, order_id, product_id, store_id, order_item_id))
), entities AS (
    SELECT unnest(['customer', 'employee', 'order', 'product', 'store']) AS entity
), checks(table_name, check_name, column_name, severity, entity) AS (
    SELECT 'dim_' || entity || 's', 'one_open_version', entity || '_id', 'error', entity FROM entities
    UNION ALL SELECT 'dim_' || entity || 's', 'has_start', 'valid_from', 'warn', entity FROM entities
    UNION ALL SELECT 'fact_orders', 'known', entity || '_id', 'error', entity FROM entities
    UNION ALL SELECT 'fact_orders', 'known', 'order_item_id', 'warn', 'order_item'
    UNION ALL SELECT 'fact_orders', 'unique', 'order_id', 'error', 'order'
), findings(check_name, entity, found) AS (
    SELECT 'one_open_version', entity, true FROM members
    GROUP BY entity, id HAVING count(*) FILTER (valid_to LIKE '9999%') <> 1
    UNION ALL SELECT 'has_start', entity, true FROM members WHERE id IS NOT NULL AND valid_from IS NULL
    UNION ALL SELECT 'known', entity, true FROM named ANTI JOIN members USING (entity, id)
    UNION ALL
    SELECT 'unique', 'order', true FROM business_rows GROUP BY order_id, order_item_id, employee_id HAVING count(*) > 1
)
SELECT *, bool_and(status <> 'error') OVER () AS may_proceed
FROM (
    SELECT table_name, check_name, column_name, count(found) AS failures, if(failures > 0, severity, 'pass') AS status
    FROM checks LEFT JOIN findings USING (check_name, entity)
    GROUP BY table_name, check_name, column_name, severity
)
