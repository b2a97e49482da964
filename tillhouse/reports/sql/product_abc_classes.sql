WITH ranked AS (
    SELECT *, row_number() OVER w AS rank_no, sum(greatest(revenue, 0)) OVER w - greatest(revenue, 0) AS revenue_before,
           sum(greatest(revenue, 0)) OVER () AS overall
    FROM (SELECT product_id, coalesce(sum(line_amount), 0) AS revenue
          FROM current_products LEFT JOIN sold_lines USING (product_id) GROUP BY product_id)
    WINDOW w AS (ORDER BY revenue DESC, product_id)
)
SELECT * EXCLUDE (overall),
       CASE WHEN revenue_before * 5 < overall * 4 THEN 'A' WHEN revenue_before * 20 < overall * 19 THEN 'B' ELSE 'C' END
           AS abc_class
FROM ranked
