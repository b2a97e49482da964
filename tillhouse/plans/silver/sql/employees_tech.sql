SELECT * EXCLUDE (run_no, screened) FROM merged_employees WHERE run_no = 3 AND NOT screened
