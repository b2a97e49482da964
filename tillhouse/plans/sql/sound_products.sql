-- The product changes that a quarantine lets through.
SELECT * FROM bronze_products WHERE product_id IS NOT NULL AND coalesce(price > 0, true)
