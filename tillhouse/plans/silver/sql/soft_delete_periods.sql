WITH flagged AS (
    SELECT customer_id, updated_timestamp, upper(trim(is_active, ' ')) IS NOT DISTINCT FROM 'N' AS deleted,
           sum(deleted::INT) OVER w AS deletes, lead(updated_timestamp) OVER w AS next_at
    FROM customers_timeline
    WINDOW w AS (PARTITION BY customer_id ORDER BY updated_timestamp)
)
SELECT customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY deletes))::INT AS period_no,
       min(updated_timestamp) AS active_from, last(next_at ORDER BY updated_timestamp) AS active_to,
       count(*) AS change_count
FROM flagged WHERE NOT deleted
GROUP BY customer_id, deletes
