-- The order versions, with a row for each line that the order had then.
SELECT * FROM orders_versions
JOIN (SELECT DISTINCT daily, run_no, order_id, order_item_id FROM wide_keys) USING (daily, run_no, order_id)
