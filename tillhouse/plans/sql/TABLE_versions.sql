-- The versions that snapshots of the wide table open. A key that starts without a time never changes.
WITH opened AS (
    SELECT *
    FROM (SELECT DISTINCT daily, run_no, $key FROM wide_keys) LEFT JOIN $table_states USING (daily, run_no, $key)
    WINDOW w AS (PARTITION BY daily, $key ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER w = 0
         OR (first_value(updated_timestamp) OVER w IS NOT NULL AND updated_timestamp > max(updated_timestamp) OVER w)
)
SELECT opened.*, run_at AS opened_at, updated_timestamp AS valid_from,
       strftime(lead(updated_timestamp, 1, TIMESTAMP '9999-12-31') OVER (PARTITION BY daily, $key ORDER BY run_no),
                '%Y-%m-%d %H:%M:%S') AS valid_to
FROM opened JOIN runs USING (run_no)
