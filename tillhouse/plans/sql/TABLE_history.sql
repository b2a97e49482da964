-- The versions that a snapshot of the current rows on each run opens.
WITH opened AS (
    SELECT * FROM $table_by_run
    WINDOW w AS (PARTITION BY $key ORDER BY run_no)
    QUALIFY row_number() OVER w = 1
         OR (first_value(updated_timestamp) OVER w IS NOT NULL AND updated_timestamp > lag(updated_timestamp) OVER w)
)
SELECT * EXCLUDE (run_no, change_id, load_date, processed_at), updated_timestamp AS valid_from,
       lead(updated_timestamp) OVER (PARTITION BY $key ORDER BY run_no) AS valid_to
FROM opened
