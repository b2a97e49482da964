-- Silver after the last run with a quarantine.
FROM merged_$table WHERE run_no = 3 AND screened
