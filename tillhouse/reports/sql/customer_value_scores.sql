SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_date) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT customer_id, max(order_timestamp)::DATE AS last_order_date, count(*) AS order_count,
           coalesce(sum(total_amount), 0) AS spend
    FROM current_orders WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
    GROUP BY customer_id
)
