-- Silver as the last run would build it from scratch: current rows, and each change without a key.
SELECT *, TIMESTAMP '2026-07-01 11:00:00' AS processed_at
FROM (FROM current_$table UNION FROM bronze_$table WHERE $key IS NULL)
