WITH posts AS (
    SELECT employee_id, updated_timestamp AS since, if(lower(trim(is_active)) = 'n', NULL, store_id) AS post
    FROM employees_timeline
    QUALIFY post IS DISTINCT FROM lag(post) OVER (PARTITION BY employee_id ORDER BY since)
), stints AS (
    SELECT *, lead(since, 1, TIMESTAMP 'infinity') OVER (PARTITION BY employee_id ORDER BY since) AS until FROM posts
), periods AS (
    SELECT post, begins, lead(begins) OVER (PARTITION BY post ORDER BY begins) AS ends
    FROM (SELECT post, since AS begins FROM stints UNION SELECT post, until FROM stints)
), takings AS (
    SELECT post, begins, coalesce(sum(total_amount), 0) AS amount
    FROM periods LEFT JOIN current_orders ON store_id = post AND order_timestamp >= begins AND order_timestamp < ends
    GROUP BY post, begins
), shares AS (
    SELECT employee_id, s.post, since, amount / count(*) OVER (PARTITION BY s.post, begins) AS amount
    FROM stints s JOIN takings t ON t.post = s.post AND begins >= since AND begins < until
)
SELECT employee_id, post AS store_id, min(since) AS joined_at, fsum(amount) AS revenue
FROM shares
GROUP BY employee_id, post
