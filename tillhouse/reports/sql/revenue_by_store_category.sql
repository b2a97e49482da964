SELECT store_id, category, store_name, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
FROM sold_lines LEFT JOIN current_products USING (product_id) LEFT JOIN current_stores USING (store_id)
GROUP BY ALL
