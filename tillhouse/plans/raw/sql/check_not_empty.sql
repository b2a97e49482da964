SELECT delivery_date, source_table, status AS load_status, if(stored_rows = 0, 'error', 'pass') AS status FROM csv_loads
