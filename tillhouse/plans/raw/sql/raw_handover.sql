WITH states AS (
    SELECT * EXCLUDE (delivery_date), min(delivery_date) AS load_date FROM delivered_orders GROUP BY ALL
)
SELECT * EXCLUDE (load_date),
       row_number() OVER (
           ORDER BY load_date, order_id NULLS FIRST, customer_id NULLS FIRST, store_id NULLS FIRST,
                    order_timestamp NULLS FIRST, payment_method NULLS FIRST, order_status NULLS FIRST,
                    total_amount NULLS FIRST, created_timestamp NULLS FIRST, updated_timestamp NULLS FIRST,
                    is_active NULLS FIRST) AS change_id,
       load_date
FROM states
