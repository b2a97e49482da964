WITH rebuilds AS (
    SELECT run_no, order_id, order_item_id, product_id, store_id, customer_id, order_timestamp::DATE AS order_date,
           quantity, unit_price, line_amount
    FROM orders_by_run LEFT JOIN order_items_by_run USING (run_no, order_id)
), changed AS (
    SELECT run_no, order_id
    FROM (SELECT run_no, order_id,
                 list((order_item_id, product_id, store_id, customer_id, order_date, quantity, unit_price, line_amount)
                      ORDER BY order_item_id) AS content
          FROM rebuilds GROUP BY run_no, order_id)
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY order_id ORDER BY run_no)
)
SELECT * EXCLUDE (run_no)
FROM rebuilds
JOIN (SELECT order_id, max(run_date) AS refreshed_on FROM changed JOIN runs USING (run_no) GROUP BY 1) USING (order_id)
WHERE run_no = 3
