SELECT customer_id, updated_timestamp AS changed_at, column_name, lag(new_value) OVER w AS old_value, new_value
FROM customers_timeline
UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (first_name, last_name, email, phone, city, province, country, is_active))
WINDOW w AS (PARTITION BY customer_id, column_name ORDER BY updated_timestamp)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
