WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM basket_items)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_count,
       a.baskets AS count_a, b.baskets AS count_b,
       pair_count * (SELECT count(DISTINCT order_id) FROM basket_items) / (count_a * count_b) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, count_a, count_b
HAVING pair_count >= 3
