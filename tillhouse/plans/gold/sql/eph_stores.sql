SELECT DISTINCT store_id, store_name, store_city, store_province, store_country, store_created_timestamp,
       store_updated_timestamp, store_is_active, store_processed_at,
       TIMESTAMP '2026-07-01 11:00:00' AS stores_gold_processed_at
FROM business_rows
