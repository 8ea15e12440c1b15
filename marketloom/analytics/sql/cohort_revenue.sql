-- uses: cohort_purchases
WITH cells AS (
    SELECT cohort_month, month_number, cohort_users, coalesce(sum(paid), 0) AS taken
    FROM cohort_purchases
    GROUP BY ALL
)
SELECT cohort_month, month_number, cohort_users,
       taken::DOUBLE AS revenue,
       (sum(taken) OVER (PARTITION BY cohort_month ORDER BY month_number))::DOUBLE
           AS cumulative_revenue,
       round((cumulative_revenue / cohort_users)::DECIMAL(38, 9), 2)::DOUBLE AS revenue_per_user
FROM cells
