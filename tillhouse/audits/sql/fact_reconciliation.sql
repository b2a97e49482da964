SELECT store_id, count(DISTINCT order_id) AS order_count, count(DISTINCT order_item_id) AS line_count,
       count(*) AS fact_rows,
       coalesce(sum(total_amount) FILTER (order_copy = 1), 0) AS true_total_amount,
       coalesce(sum(total_amount), 0) AS fact_total_amount,
       coalesce(sum(line_amount) FILTER (line_copy = 1), 0) AS true_line_amount,
       coalesce(sum(line_amount), 0) AS fact_line_amount,
       bool_and(line_copy = 1 OR order_item_id IS NULL) AS grain_ok
FROM (SELECT *, row_number() OVER (PARTITION BY order_id) AS order_copy,
             row_number() OVER (PARTITION BY order_item_id) AS line_copy
      FROM business_rows)
GROUP BY store_id
