-- uses: rfm_users
SELECT * FROM rfm_users ORDER BY customer_unique_id LIMIT 5000
