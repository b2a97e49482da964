SELECT *, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT product_id, price, updated_timestamp AS valid_from FROM products_timeline
    WINDOW w AS (PARTITION BY product_id ORDER BY updated_timestamp)
    QUALIFY row_number() OVER w = 1 OR price IS DISTINCT FROM lag(price) OVER w
)
