WITH sides AS (
    SELECT *, load_date > DATE '2026-06-01' AS in_batch FROM bronze_customers
    QUALIFY row_number() OVER (PARTITION BY in_batch, customer_id, CASE WHEN customer_id IS NULL THEN change_id END
                               ORDER BY updated_timestamp DESC NULLS LAST, change_id DESC) = 1
)
SELECT * EXCLUDE (in_batch),
       CASE WHEN NOT in_batch THEN 'kept' WHEN count(*) OVER w = 2 THEN 'updated' ELSE 'inserted' END AS merge_action
FROM sides
WINDOW w AS (PARTITION BY customer_id, CASE WHEN customer_id IS NULL THEN change_id END)
QUALIFY in_batch OR count(*) OVER w = 1
