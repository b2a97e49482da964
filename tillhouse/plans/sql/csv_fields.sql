-- Each data record of a known table, with its declared columns and its fields after unquoting.
WITH declared(source_table, own_columns) AS (VALUES
    ('customers', 'customer_id:int first_name:100 last_name:100 email:255 phone:50 city:100 province:100 country:100'),
    ('stores', 'store_id:int store_name:255 city:100 province:100 country:100'),
    ('products', 'product_id:int product_name:255 category:100 brand:100 price:price'),
    ('employees', 'employee_id:int store_id:int first_name:100 last_name:100 email:255 job_title:100 salary:price'),
    ('orders', 'order_id:int customer_id:int store_id:int order_timestamp:time payment_method:50 order_status:50 '
               || 'total_amount:amount'),
    ('order_items', 'order_item_id:int order_id:int product_id:int quantity:int unit_price:price line_amount:amount')
)
SELECT r.*,
       string_split(own_columns || ' created_timestamp:time updated_timestamp:time is_active:1', ' ') AS declarations,
       [nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '')
        FOR raw IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\n]*),', 1)] AS f,
       NOT regexp_full_match(record_text || ',', '(("([^"]|"")*"|[^",\n]*),)*')
           OR len(f) <> len(declarations) AS malformed
FROM csv_records r JOIN declared USING (source_table)
WHERE record_no <> 0
