SELECT order_item_id, order_id, order_timestamp, line_amount,
       l.product_id, p.updated_timestamp AS product_valid_from, category, price AS list_price,
       l.customer_id, c.updated_timestamp AS customer_valid_from, city AS customer_city, country AS customer_country
FROM sold_lines l
ASOF LEFT JOIN products_timeline p ON p.product_id = l.product_id AND p.updated_timestamp <= order_timestamp
ASOF LEFT JOIN customers_timeline c ON c.customer_id = l.customer_id AND c.updated_timestamp <= order_timestamp
