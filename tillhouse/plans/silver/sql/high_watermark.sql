SELECT source_table, coalesce(max(updated_timestamp), TIMESTAMP '1900-01-01') AS mark
FROM source_names LEFT JOIN all_changes USING (source_table)
GROUP BY source_table
