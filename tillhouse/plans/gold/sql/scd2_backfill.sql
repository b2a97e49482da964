SELECT customer_id, first_name, last_name, email, phone, city, province, country, is_active,
       (row_number() OVER w)::INT AS version_no, updated_timestamp AS valid_from,
       strftime(lead(updated_timestamp, 1, TIMESTAMP '9999-12-31') OVER w, '%Y-%m-%d %H:%M:%S') AS valid_to,
       lead(updated_timestamp) OVER w IS NULL AS is_current
FROM customers_timeline
WINDOW w AS (PARTITION BY customer_id ORDER BY updated_timestamp)
