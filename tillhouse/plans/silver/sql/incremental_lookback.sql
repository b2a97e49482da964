WITH offered AS (
    SELECT run_no, b.*, run_at AS processed_at FROM runs JOIN sound_orders b ON load_date <= last_load
), after_two AS (
    FROM offered WHERE run_no = 1 OR (run_no = 2 AND updated_timestamp + INTERVAL 7 DAY >= coalesce(
        (SELECT max(updated_timestamp) FROM offered WHERE run_no = 1), TIMESTAMP '1900-01-01'))
), after_three AS (
    FROM after_two
    UNION ALL
    FROM offered WHERE run_no = 3 AND updated_timestamp + INTERVAL 7 DAY >= coalesce(
        (SELECT max(updated_timestamp) FROM after_two), TIMESTAMP '1900-01-01')
)
SELECT * EXCLUDE (run_no) FROM after_three
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_timestamp DESC NULLS LAST, change_id DESC, run_no) = 1
