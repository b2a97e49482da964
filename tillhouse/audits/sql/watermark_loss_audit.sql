WITH loads AS (
    SELECT source_table, load_date, max(updated_timestamp) AS newest FROM all_changes GROUP BY ALL
), marks AS (
    SELECT a.source_table, a.load_date,
           if(count(b.load_date) > 0, coalesce(max(b.newest), TIMESTAMP '1900-01-01'), NULL) AS mark
    FROM loads a LEFT JOIN loads b ON b.source_table = a.source_table AND b.load_date < a.load_date
    GROUP BY ALL
)
SELECT source_table, load_date, mark, count(*) AS change_count,
       count(*) FILTER (mark IS NULL OR updated_timestamp > mark) AS taken_count,
       count(*) FILTER (updated_timestamp = mark) AS tied_count,
       count(*) FILTER (updated_timestamp < mark) AS late_count,
       count(mark) FILTER (updated_timestamp IS NULL) AS untimed_count,
       greatest(max((epoch_us(mark) - epoch_us(updated_timestamp) + 999999) // 1000000), 0) AS lookback_seconds
FROM (SELECT DISTINCT * FROM all_changes) JOIN marks USING (source_table, load_date)
GROUP BY ALL
