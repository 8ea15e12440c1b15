-- uses: rfm_metrics
SELECT *,
       CASE
           WHEN r_score > 3 THEN
               if(f_score < 3, 'New Customers',
                  if(least(f_score, m_score) > 3, 'Champions', 'Loyal'))
           WHEN r_score = 3 THEN if(f_score < 3, 'Lost', 'Potential Loyalist')
           ELSE if(f_score = 1, 'Lost', if(f_score < 4, 'Hibernating', 'At Risk'))
       END AS segment
FROM (
    SELECT *,
           (ntile(5) OVER stalest_first)::INT AS r_score,
           (ntile(5) OVER fewest_first)::INT AS f_score,
           (ntile(5) OVER least_first)::INT AS m_score
    FROM rfm_metrics
    WINDOW stalest_first AS (ORDER BY last_order_date NULLS FIRST, customer_unique_id),
           fewest_first AS (ORDER BY frequency, customer_unique_id),
           least_first AS (ORDER BY monetary, customer_unique_id)
)
