-- The keys with several rows in a feed.
SELECT '$table' AS source_table, $key AS key_value, sum(n)::BIGINT AS row_count,
       sum(changes)::BIGINT AS change_count, count(*) AS state_count
FROM (SELECT * EXCLUDE (change_id, load_date), count(*) AS n, count(DISTINCT change_id) AS changes
      FROM bronze_$table WHERE $key IS NOT NULL GROUP BY ALL)
GROUP BY $key HAVING row_count > 1
