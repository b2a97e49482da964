SELECT *, TIMESTAMP '2026-07-01 11:00:00' AS processed_at FROM bronze_orders
