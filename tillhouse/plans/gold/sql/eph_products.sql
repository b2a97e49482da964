SELECT DISTINCT product_id, product_name, category, brand, price, product_created_timestamp,
       product_updated_timestamp, product_is_active, TIMESTAMP '2026-07-01 11:00:00' AS products_gold_processed_at
FROM business_rows
