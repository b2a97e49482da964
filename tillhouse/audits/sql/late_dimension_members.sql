WITH named AS (
    SELECT 'customer' AS entity, customer_id AS key_value, change_id, load_date FROM bronze_orders
    UNION ALL SELECT 'product', product_id, change_id, load_date FROM bronze_order_items
), known AS (
    SELECT rtrim(source_table, 's') AS entity, key_value, min(load_date) AS first_known FROM all_changes GROUP BY ALL
)
SELECT entity, key_value, min(load_date) AS first_needed, first_known, (first_known - first_needed)::INT AS days_waited,
       count(DISTINCT change_id) FILTER (coalesce(load_date < first_known, true)) AS early_changes
FROM named LEFT JOIN known USING (entity, key_value)
WHERE key_value IS NOT NULL
GROUP BY entity, key_value, first_known
HAVING coalesce(first_known > first_needed, true)
