SELECT DISTINCT order_id, order_item_id, payment_method, order_status, order_timestamp, order_created_timestamp,
       order_updated_timestamp, order_is_active, order_processed_at, obt_b_processed_at,
       TIMESTAMP '2026-07-01 11:00:00' AS order_gold_processed_at
FROM business_rows
