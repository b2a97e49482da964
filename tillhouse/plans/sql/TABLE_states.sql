-- What gold is built from on each run: the current rows, or for the daily job, silver if it passed the gate.
SELECT false AS daily, * FROM $table_by_run
UNION ALL
SELECT true, * EXCLUDE (screened) FROM merged_$table
WHERE NOT screened AND run_no NOT IN (SELECT run_no FROM silver_grades WHERE failed)
