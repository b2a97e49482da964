-- The changes that a quarantine lets through.
SELECT * FROM bronze_$table WHERE $key IS NOT NULL
