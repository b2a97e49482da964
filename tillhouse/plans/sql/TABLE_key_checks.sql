-- The failures of the two checks on a freshly built silver table's key.
SELECT '$table_tech' AS table_name, unnest(['not_null', 'unique']) AS check_name, '$key' AS column_name,
       unnest([coalesce(max(n) FILTER ($key IS NULL), 0), count($key) FILTER (n > 1)]) AS failures
FROM (SELECT $key, count(*) AS n FROM rebuilt_$table GROUP BY $key)
