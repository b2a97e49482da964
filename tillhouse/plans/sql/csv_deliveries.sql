-- What each delivery holds for each expected table.
WITH expected AS (
    SELECT DISTINCT delivery_date,
           unnest(['customers', 'stores', 'products', 'employees', 'orders', 'order_items']) AS source_table
    FROM (SELECT DISTINCT delivery_date FROM csv_records)
)
SELECT e.delivery_date, e.source_table,
       count(DISTINCT r.file_name) AS file_count,
       coalesce(sum(strlen(r.record_text) + 1), 0)::BIGINT AS byte_count,
       count(*) FILTER (r.record_no <> 0) AS record_count,
       count(*) FILTER (r.record_no <> 0 AND g.record_id IS NULL) AS bad_count,
       count(*) FILTER (r.record_no <> 0 AND regexp_matches(r.record_text, '[\r\n]')) AS broken_count,
       max(g.f[-2])::TIMESTAMP AS max_updated
FROM expected e
LEFT JOIN csv_records r USING (delivery_date, source_table)
LEFT JOIN csv_good g ON g.record_id = r.record_id
GROUP BY ALL
