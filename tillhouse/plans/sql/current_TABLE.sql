-- The newest change of each key.
SELECT * FROM bronze_$table
WHERE $key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY $key ORDER BY updated_timestamp DESC NULLS LAST, change_id DESC) = 1
