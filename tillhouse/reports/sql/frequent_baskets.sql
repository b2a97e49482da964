WITH RECURSIVE overall AS (
    SELECT count(DISTINCT order_id) AS n FROM basket_items
), occurrences AS (
    SELECT order_id, [product_id] AS ids, count(*) OVER (PARTITION BY product_id) AS basket_count
    FROM basket_items
    QUALIFY basket_count >= 5 AND basket_count * 1000 >= (FROM overall)
    UNION ALL
    SELECT order_id, list_append(ids, product_id), count(*) OVER (PARTITION BY ids, product_id) AS together
    FROM occurrences JOIN basket_items USING (order_id)
    WHERE product_id > ids[-1]
    QUALIFY together >= 5 AND together * 1000 >= (FROM overall)
)
SELECT DISTINCT array_to_string(ids, ',') AS product_ids, len(ids)::INT AS set_size, basket_count,
       basket_count / (FROM overall) AS support
FROM occurrences
