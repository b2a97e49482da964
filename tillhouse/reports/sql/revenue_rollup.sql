SELECT (4 - grouping(order_month) - grouping(country) - grouping(province) - grouping(store_id))::INT AS depth,
       order_month, country, province, store_id, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(total_amount), 0) AS revenue
FROM (SELECT *, date_trunc('month', order_timestamp)::DATE AS order_month FROM current_orders)
LEFT JOIN current_stores USING (store_id)
GROUP BY ROLLUP (order_month, country, province, store_id)
HAVING count(*) > 0
