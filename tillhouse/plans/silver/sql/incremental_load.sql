WITH refreshed AS (
    SELECT *, TIMESTAMP '2026-06-01 11:00:00' AS processed_at FROM bronze_orders WHERE load_date <= DATE '2026-06-01'
)
FROM (
    FROM refreshed
    UNION ALL
    SELECT *, TIMESTAMP '2026-07-01 11:00:00' FROM bronze_orders
    WHERE updated_timestamp > coalesce((SELECT max(updated_timestamp) FROM refreshed), TIMESTAMP '1900-01-01')
)
QUALIFY row_number() OVER (PARTITION BY order_id, CASE WHEN order_id IS NULL THEN change_id END
                           ORDER BY updated_timestamp DESC NULLS LAST, change_id DESC) = 1
