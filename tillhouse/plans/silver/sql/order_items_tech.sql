SELECT * EXCLUDE (run_no, screened) FROM merged_order_items WHERE run_no = 3 AND NOT screened
