SELECT delivery_date, source_table,
       CASE WHEN file_count = 0 THEN 'missing'
            WHEN bad_count + broken_count > 0 THEN 'rejected' ELSE 'loaded' END AS status,
       if(status = 'loaded', record_count, 0) AS stored_rows,
       if(status = 'loaded', max_updated, NULL) AS max_updated
FROM csv_deliveries
