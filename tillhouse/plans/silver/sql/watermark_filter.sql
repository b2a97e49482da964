SELECT * FROM bronze_orders
WHERE updated_timestamp > coalesce(
    (SELECT max(updated_timestamp) FROM bronze_orders WHERE load_date <= DATE '2026-05-01'), TIMESTAMP '1900-01-01')
