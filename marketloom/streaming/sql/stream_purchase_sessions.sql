-- uses: numbered_purchases
WITH flagged AS (
    SELECT *,
           bought_at > lag(bought_at) OVER (PARTITION BY buyer ORDER BY nth) + INTERVAL 30 MINUTE
               AS after_pause
    FROM numbered_purchases
),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY buyer ORDER BY nth) AS visit
    FROM flagged
)
SELECT buyer AS customer_unique_id, min(bought_at) AS session_start, max(bought_at) AS session_end,
       count(*) AS orders
FROM numbered
GROUP BY buyer, visit
