SELECT order_id, o.store_id, order_timestamp, total_amount, store_name,
       employee_id, job_title, e.created_timestamp AS employee_created_timestamp
FROM current_orders o
LEFT JOIN current_stores s ON s.store_id = o.store_id
LEFT JOIN (FROM current_employees WHERE is_active = 'Y') e
  ON e.store_id = s.store_id AND if(e.created_timestamp IS NULL, true, e.created_timestamp <= order_timestamp)
