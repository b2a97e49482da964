WITH days AS (
    SELECT store_id, order_timestamp::DATE AS order_date, count(*) AS order_count,
           coalesce(sum(total_amount), 0) AS revenue
    FROM current_orders GROUP BY ALL
)
SELECT d.*, sum(e.revenue) FILTER (d.order_date - e.order_date < 7) AS revenue_7d,
       coalesce(sum(e.revenue) FILTER (d.order_date - e.order_date = 7), 0) AS revenue_week_ago,
       sum(e.revenue) FILTER (e.order_date >= date_trunc('month', d.order_date)) AS revenue_month_to_date
FROM days d JOIN days e ON e.store_id = d.store_id AND d.order_date - e.order_date BETWEEN 0 AND 31
GROUP BY ALL
