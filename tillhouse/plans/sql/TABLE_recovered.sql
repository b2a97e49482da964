-- What a rebuild changes in a silver table after the three merging runs.
WITH merged AS (FROM merged_$table WHERE run_no = 3 AND NOT screened)
SELECT '$table_tech' AS table_name, (SELECT count(*) FROM merged) AS rows_before, count(*) AS rows_after,
       count(a.$key) - count(b.$key) AS keys_added, count(*) FILTER (a.change_id <> b.change_id) AS keys_changed
FROM rebuilt_$table a LEFT JOIN merged b ON a.$key = b.$key
