SELECT * REPLACE (strftime(coalesce(valid_to, TIMESTAMP '9999-12-31'), '%Y-%m-%d %H:%M:%S') AS valid_to)
FROM products_history
