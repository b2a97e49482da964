-- Of a key's rows with one time in one delivery, the hand-over numbers the greatest last, so that one wins.
WITH days AS (
    SELECT DISTINCT delivery_date AS run_date FROM csv_records
), landed AS (
    SELECT source_table, delivery_date, f, f[1]::BIGINT AS id, f[-2]::TIMESTAMP AS changed_at,
           [(f[i] IS NOT NULL,
             if(regexp_matches(declarations[i], ':(int|price|amount)'), try_cast(f[i] AS DECIMAL(38,2)), NULL),
             if(regexp_matches(declarations[i], ':(int|price|amount)'), NULL, f[i]))
            FOR i IN range(1, len(f) + 1)] AS cells
    FROM csv_good JOIN csv_loads USING (delivery_date, source_table)
    WHERE status = 'loaded' AND f[1] IS NOT NULL
      AND NOT coalesce(source_table = 'products' AND try_cast(f[5] AS DECIMAL(10,2)) <= 0, false)
), taken AS (
    SELECT * FROM landed
    WINDOW earlier AS (
        PARTITION BY source_table ORDER BY delivery_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY delivery_date = (SELECT min(run_date) FROM days)
         OR changed_at > coalesce(max(changed_at) OVER earlier, TIMESTAMP '1900-01-01')
), silver AS (
    SELECT run_date, source_table, id, changed_at, try_cast(f[2] AS BIGINT) AS second_id,
           try_cast(f[3] AS BIGINT) AS third_id, try_cast(f[6] AS DECIMAL(12,2)) AS line_amount
    FROM days JOIN taken ON delivery_date <= run_date
    QUALIFY row_number() OVER (
        PARTITION BY run_date, source_table, id ORDER BY changed_at DESC NULLS LAST, cells DESC) = 1
), wide AS (
    SELECT o.run_date, o, c, l, p, e, s
    FROM (FROM silver WHERE source_table = 'orders') o
    LEFT JOIN (FROM silver WHERE source_table = 'customers') c ON c.run_date = o.run_date AND c.id = o.second_id
    LEFT JOIN (FROM silver WHERE source_table = 'order_items') l ON l.run_date = o.run_date AND l.second_id = o.id
    LEFT JOIN (FROM silver WHERE source_table = 'products') p ON p.run_date = o.run_date AND p.id = l.third_id
    LEFT JOIN (FROM silver WHERE source_table = 'employees') e ON e.run_date = o.run_date AND e.second_id = o.third_id
    LEFT JOIN (FROM silver WHERE source_table = 'stores') s ON s.run_date = o.run_date AND s.id = o.third_id
), members(table_name, opened_on, id, part, changed_at) AS (
    SELECT 'dim_customers', run_date, c.id, NULL::BIGINT, c.changed_at FROM wide
    UNION SELECT 'dim_employees', run_date, e.id, o.third_id, e.changed_at FROM wide
    UNION SELECT 'dim_orders', run_date, o.id, l.id, o.changed_at FROM wide
    UNION SELECT 'dim_products', run_date, p.id, NULL, p.changed_at FROM wide
    UNION SELECT 'dim_stores', run_date, o.third_id, NULL, s.changed_at FROM wide
), opened AS (
    SELECT * FROM members
    WINDOW earlier AS (
        PARTITION BY table_name, id ORDER BY opened_on RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING)
    QUALIFY count(*) OVER earlier = 0
         OR (first_value(changed_at) OVER earlier IS NOT NULL AND changed_at > max(changed_at) OVER earlier)
), held(run_date, table_name, id, closed, line_amount) AS (
    SELECT run_date, source_table || '_tech', id, false, line_amount FROM silver
    UNION ALL
    SELECT run_date, unnest(['obt_biz', 'fact_orders']), o.id, false, l.line_amount FROM wide
    UNION ALL
    SELECT run_date, table_name, id, opened_on < max(opened_on) OVER (PARTITION BY run_date, table_name, id), NULL
    FROM days JOIN opened ON opened_on <= run_date
), listed AS (
    SELECT run_date, unnest(['customers_tech', 'stores_tech', 'products_tech', 'employees_tech', 'orders_tech',
                             'order_items_tech', 'obt_biz', 'dim_customers', 'dim_employees', 'dim_orders',
                             'dim_products', 'dim_stores', 'fact_orders']) AS table_name
    FROM days
)
SELECT run_date, table_name, count(closed) AS row_count, count(DISTINCT id) AS key_count,
       count(*) FILTER (closed) AS closed_count,
       if(table_name IN ('order_items_tech', 'obt_biz', 'fact_orders'), coalesce(sum(line_amount), 0), NULL) AS amount
FROM listed LEFT JOIN held USING (run_date, table_name)
GROUP BY run_date, table_name
