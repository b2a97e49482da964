SELECT DISTINCT employee_id, employee_first_name, employee_last_name, employee_email, job_title, salary, store_id,
       employee_created_timestamp, employee_updated_timestamp, employee_is_active, employee_processed_at,
       TIMESTAMP '2026-07-01 11:00:00' AS employees_gold_processed_at
FROM business_rows
