SELECT delivery_date, source_table, file_count, byte_count, file_count = 0 AS missing FROM csv_deliveries
