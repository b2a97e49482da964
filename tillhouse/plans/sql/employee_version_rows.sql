-- The employee versions, in which the null key has a row for each store without staff.
SELECT v.* REPLACE (k.store_id AS store_id)
FROM employees_versions v
JOIN (SELECT DISTINCT daily, run_no, employee_id, store_id FROM wide_keys) k
  ON k.daily = v.daily AND k.run_no = v.run_no AND k.employee_id IS NOT DISTINCT FROM v.employee_id
