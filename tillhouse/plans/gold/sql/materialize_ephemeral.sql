SELECT customer_country, count(DISTINCT customer_id) AS customer_count FROM business_rows GROUP BY customer_country
