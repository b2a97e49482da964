-- The status of each table in each load, and what it holds afterwards.
WITH graded AS (
    SELECT *, CASE WHEN file_count = 0 THEN 'missing'
                   WHEN min(file_count) OVER (PARTITION BY delivery_date) = 0 THEN 'skipped'
                   WHEN bad_count > 0 THEN 'rejected'
                   WHEN record_count = 0 THEN 'empty'
                   ELSE 'loaded' END AS status
    FROM csv_deliveries
)
SELECT d.delivery_date, d.source_table, d.status, d.record_count,
       coalesce(held.record_count, 0) AS stored_rows, held.max_updated
FROM graded d
ASOF LEFT JOIN (FROM graded WHERE status IN ('loaded', 'empty')) held
  ON held.source_table = d.source_table AND held.delivery_date <= d.delivery_date
