SELECT source_table, load_date, count(*) AS row_count, count(DISTINCT change_id) AS change_count,
       min(updated_timestamp) AS min_updated, max(updated_timestamp) AS max_updated
FROM all_changes GROUP BY ALL
