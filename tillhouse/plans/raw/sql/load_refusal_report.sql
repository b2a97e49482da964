SELECT delivery_date, source_table, file_name, column_name, reason, raw_value, count(*) AS record_count
FROM csv_faults JOIN csv_records USING (record_id, source_table) JOIN csv_loads USING (delivery_date, source_table)
WHERE status = 'rejected'
GROUP BY ALL
UNION ALL
SELECT delivery_date, source_table, NULL, NULL, if(status = 'missing', 'missing', 'empty'), NULL, 0
FROM csv_loads
WHERE status = 'missing' OR (status <> 'skipped' AND stored_rows = 0)
