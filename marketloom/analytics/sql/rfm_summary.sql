-- uses: rfm_users
SELECT segment, users,
       round(recency::DECIMAL(38, 9), 1)::DOUBLE AS avg_recency_days,
       round((orders / users)::DECIMAL(38, 9), 2)::DOUBLE AS avg_frequency,
       round((spend / users)::DECIMAL(38, 9), 2)::DOUBLE AS avg_monetary,
       spend::DOUBLE AS total_monetary
FROM (
    SELECT segment, count(*) AS users, avg(recency_days) AS recency, sum(frequency) AS orders,
           sum(monetary::DECIMAL(18, 2)) AS spend
    FROM rfm_users
    GROUP BY segment
)
ORDER BY spend DESC, segment
