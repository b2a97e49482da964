SELECT DISTINCT order_id, store_id, COLUMNS('^employee_(id|first_name|last_name|email)'), job_title, salary,
       COLUMNS('^employee_(created|updated|is|processed)_')
FROM business_rows
