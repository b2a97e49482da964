SELECT *, if(failures > 0, 'error', 'pass') AS status, max(failures) OVER () = 0 AS may_proceed
FROM (
    FROM customers_key_checks
    UNION ALL FROM stores_key_checks
    UNION ALL FROM products_key_checks
    UNION ALL FROM employees_key_checks
    UNION ALL FROM orders_key_checks
    UNION ALL FROM order_items_key_checks
    UNION ALL SELECT 'products_tech', 'positive_price', 'price', count(*) FROM rebuilt_products WHERE price <= 0
)
