WITH statuses AS (
    SELECT order_id, updated_timestamp, lower(trim(order_status, ' ')) IS NOT DISTINCT FROM 'pending' AS pending,
           min(updated_timestamp) FILTER (pending) OVER (PARTITION BY order_id) AS pending_since
    FROM orders_timeline
)
SELECT order_id, pending_since,
       min(updated_timestamp) FILTER (NOT pending AND updated_timestamp > pending_since) AS moved_on_at
FROM statuses
GROUP BY order_id, pending_since
HAVING coalesce(moved_on_at, (SELECT max(updated_timestamp) FROM statuses)) > pending_since + INTERVAL 72 HOUR
