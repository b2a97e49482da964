SELECT record_id, source_table, column_name, reason, raw_value FROM csv_faults
