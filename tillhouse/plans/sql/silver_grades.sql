-- Each silver table's size after each run, and whether it fails the gate.
SELECT run_no, table_name, count(*) AS row_count, count(DISTINCT id) AS key_count,
       count(DISTINCT id) < count(*) OR coalesce(min(price) <= 0, false) AS failed
FROM (
    SELECT screened, run_no, 'customers_tech', customer_id, NULL FROM merged_customers
    UNION ALL SELECT screened, run_no, 'stores_tech', store_id, NULL FROM merged_stores
    UNION ALL SELECT screened, run_no, 'products_tech', product_id, price FROM merged_products
    UNION ALL SELECT screened, run_no, 'employees_tech', employee_id, NULL FROM merged_employees
    UNION ALL SELECT screened, run_no, 'orders_tech', order_id, NULL FROM merged_orders
    UNION ALL SELECT screened, run_no, 'order_items_tech', order_item_id, NULL FROM merged_order_items
) AS t(screened, run_no, table_name, id, price)
WHERE NOT screened
GROUP BY run_no, table_name
