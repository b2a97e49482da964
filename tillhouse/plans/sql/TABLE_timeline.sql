-- One change per key and time.
SELECT * FROM bronze_$table
WHERE $key IS NOT NULL AND updated_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY $key, updated_timestamp ORDER BY change_id DESC) = 1
