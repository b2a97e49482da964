SELECT run_date, table_name, status, row_count FROM daily_tables
