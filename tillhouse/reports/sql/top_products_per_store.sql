SELECT store_id, order_month,
       (row_number() OVER (PARTITION BY store_id, order_month ORDER BY revenue DESC, product_id))::INT AS rank_no,
       product_id, product_name, units, revenue
FROM (
    SELECT store_id, date_trunc('month', order_timestamp)::DATE AS order_month, product_id,
           coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_amount), 0) AS revenue
    FROM sold_lines
    WHERE store_id IS NOT NULL AND order_timestamp IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
) LEFT JOIN current_products USING (product_id)
QUALIFY rank_no <= 5
