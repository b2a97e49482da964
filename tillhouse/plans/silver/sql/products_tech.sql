SELECT * EXCLUDE (run_no, screened) FROM merged_products WHERE run_no = 3 AND NOT screened
