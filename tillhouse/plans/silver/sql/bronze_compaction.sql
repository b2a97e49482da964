SELECT DISTINCT *, count(*) OVER state AS copies, min(load_date) OVER state AS first_load_date
FROM bronze_order_items
WINDOW state AS (PARTITION BY order_item_id, order_id, product_id, quantity, unit_price, line_amount,
                              created_timestamp, updated_timestamp, is_active)
QUALIFY change_id = max(change_id) OVER state
