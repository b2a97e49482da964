SELECT load_date,
       coalesce(nullif(concat_ws(',', if(order_item_id IS NULL, 'null_key', NULL),
                                      if(order_id IS NULL, 'null_order', NULL),
                                      if(updated_timestamp IS NULL, 'null_time', NULL),
                                      if(quantity <= 0, 'bad_quantity', NULL)), ''), 'accepted') AS outcome,
       count(*) AS row_count, coalesce(sum(line_amount), 0) AS amount
FROM bronze_order_items GROUP BY ALL
