WITH changes AS (
    SELECT product_id, updated_timestamp AS changed_at,
           lag(price) OVER (PARTITION BY product_id ORDER BY updated_timestamp) AS old_price, price AS new_price
    FROM products_timeline WHERE price IS NOT NULL
    QUALIFY old_price <> new_price
)
SELECT c.*,
       coalesce(sum(quantity) FILTER (order_timestamp < changed_at), 0)::BIGINT AS units_before,
       coalesce(sum(quantity) FILTER (order_timestamp >= changed_at), 0)::BIGINT AS units_after,
       coalesce(sum(line_amount) FILTER (order_timestamp < changed_at), 0) AS revenue_before,
       coalesce(sum(line_amount) FILTER (order_timestamp >= changed_at), 0) AS revenue_after
FROM changes c
LEFT JOIN sold_lines l ON l.product_id = c.product_id
 AND order_timestamp >= changed_at - INTERVAL 14 DAY AND order_timestamp < changed_at + INTERVAL 14 DAY
GROUP BY ALL
