SELECT customer_id, COLUMNS(* EXCLUDE (customer_id, change_id, load_date)) AS 'customer_\0'
FROM rebuilt_customers WHERE customer_id IS NOT NULL
