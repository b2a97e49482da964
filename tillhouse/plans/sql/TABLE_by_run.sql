-- The current rows as each run sees them.
SELECT run_no, b.*, run_at AS processed_at
FROM runs JOIN bronze_$table b ON load_date <= last_load
WHERE $key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_no, $key ORDER BY updated_timestamp DESC NULLS LAST, change_id DESC) = 1
