SELECT source_table, count(*) AS stamped_rows, count(DISTINCT now()) AS distinct_stamps FROM all_changes GROUP BY 1
