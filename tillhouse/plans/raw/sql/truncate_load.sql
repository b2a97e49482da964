SELECT * EXCLUDE (delivery_date)
FROM delivered_orders
WHERE delivery_date = (
    SELECT max(delivery_date) FROM csv_deliveries WHERE source_table = 'orders' AND file_count > 0 AND bad_count = 0)
