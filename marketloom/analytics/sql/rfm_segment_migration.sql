-- uses: purchases, rfm_users
WITH earlier AS (
    SELECT buyer,
           ntile(5) OVER (ORDER BY max(bought_on), buyer) AS r,
           ntile(5) OVER (ORDER BY count(*), buyer) AS f,
           ntile(5) OVER (ORDER BY sum(coalesce(paid, 0)), buyer) AS m
    FROM purchases
    WHERE bought_on < DATE '2023-07-01'
    GROUP BY buyer
),
moves AS (
    SELECT CASE
               WHEN buyer IS NULL THEN 'None'
               WHEN r > 3 THEN if(f < 3, 'New Customers', if(least(f, m) > 3, 'Champions', 'Loyal'))
               WHEN r = 3 THEN if(f < 3, 'Lost', 'Potential Loyalist')
               ELSE if(f = 1, 'Lost', if(f < 4, 'Hibernating', 'At Risk'))
           END AS from_segment,
           segment AS to_segment,
           count(*) AS users
    FROM rfm_users
    LEFT JOIN earlier ON buyer = customer_unique_id
    GROUP BY ALL
)
SELECT *,
       round((100 * users / sum(users) OVER (PARTITION BY from_segment))::DECIMAL(38, 10), 2)
           ::DOUBLE AS share_pct
FROM moves
