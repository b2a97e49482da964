SELECT *, (SELECT min(run_at) FROM runs WHERE load_date <= last_load) AS processed_at FROM current_order_items
