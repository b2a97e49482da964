SELECT source_table, max(updated_timestamp) AS newest,
       date_sub('second', newest, TIMESTAMP '2026-07-01 11:00:00') AS age_seconds,
       CASE WHEN age_seconds <= 86400 THEN 'pass' WHEN age_seconds <= 259200 THEN 'warn' ELSE 'error' END AS status
FROM source_names LEFT JOIN all_changes USING (source_table)
GROUP BY source_table
