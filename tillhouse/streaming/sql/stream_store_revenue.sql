SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS order_count,
       count(*) FILTER (cancelled) AS cancelled_count, coalesce(sum(total_amount) FILTER (NOT cancelled), 0) AS revenue
FROM (SELECT *, lower(trim(order_status, ' ')) IS NOT DISTINCT FROM 'cancelled' AS cancelled FROM current_orders)
GROUP BY ALL
