WITH stays AS (
    SELECT order_id, updated_timestamp, lower(trim(order_status, ' ')) AS status FROM orders_timeline
    WHERE status <> ''
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY updated_timestamp)
), moves AS (
    SELECT order_id, status AS from_status, lead(status) OVER w AS to_status,
           date_sub('second', updated_timestamp, lead(updated_timestamp) OVER w) AS duration
    FROM stays
    WINDOW w AS (PARTITION BY order_id ORDER BY updated_timestamp)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
       avg(duration) AS mean_seconds, median(duration) AS median_seconds, max(duration) AS max_seconds
FROM moves WHERE to_status IS NOT NULL
GROUP BY ALL
