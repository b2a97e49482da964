SELECT order_id, total_amount, count(order_item_id) AS line_count, coalesce(sum(line_amount), 0) AS lines_amount,
       total_amount - lines_amount AS difference,
       CASE WHEN line_count = 0 THEN 'no_lines'
            WHEN total_amount IS NULL THEN 'null_total'
            WHEN count(line_amount) < line_count THEN 'null_line'
            WHEN difference <> 0 THEN 'mismatch' END AS finding
FROM current_orders LEFT JOIN current_order_items USING (order_id)
GROUP BY order_id, total_amount
HAVING finding IS NOT NULL
