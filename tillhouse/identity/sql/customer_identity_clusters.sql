WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' || nullif(lower(trim(email, ' ')), '') AS contact FROM current_customers
    UNION ALL
    SELECT customer_id, 'phone' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') FROM current_customers
), reached AS (
    SELECT customer_id, customer_id AS other FROM current_customers
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r JOIN contacts a ON a.customer_id = r.other JOIN contacts b USING (contact)
)
SELECT customer_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
