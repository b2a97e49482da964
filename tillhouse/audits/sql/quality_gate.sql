SELECT *, bool_and(status <> 'error') OVER () AS may_proceed
FROM (
    SELECT table_name, check_name, column_name, count(change_id) AS failures,
           if(failures > 0, severity, 'pass') AS status
    FROM (VALUES ('products', 'positive_price', 'price', 'error'),
                 ('order_items', 'positive_quantity', 'quantity', 'warn'),
                 ('order_items', 'line_arithmetic', 'line_amount', 'warn'),
                 ('orders', 'total_not_negative', 'total_amount', 'warn'))
         AS t(table_name, check_name, column_name, severity)
    LEFT JOIN rule_breaches ON rule_name = check_name
    GROUP BY table_name, check_name, column_name, severity
)
