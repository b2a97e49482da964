SELECT source_table AS table_name, count(change_id) AS row_count
FROM source_names LEFT JOIN all_changes USING (source_table) GROUP BY 1
