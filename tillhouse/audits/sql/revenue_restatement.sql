WITH states AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) = 1 AS is_new FROM orders_by_run WHERE run_no > 1
), months AS (
    SELECT date_trunc('month', order_timestamp)::DATE AS order_month,
           coalesce(sum(total_amount) FILTER (run_no = 2), 0) AS reported_revenue,
           coalesce(sum(total_amount) FILTER (is_new), 0) AS added,
           coalesce(sum(total_amount) FILTER (run_no = 3), 0) AS current_revenue
    FROM states GROUP BY order_month
)
SELECT order_month, reported_revenue, added, current_revenue - reported_revenue - added AS corrected, current_revenue
FROM months
