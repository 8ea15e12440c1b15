-- uses: cohort_purchases
SELECT *, round((100 * retained_users / cohort_users)::DECIMAL(38, 10), 2)::DOUBLE AS retention_pct
FROM (
    SELECT cohort_month, cohort_users, month_number, count(DISTINCT buyer) AS retained_users
    FROM cohort_purchases
    GROUP BY ALL
)
ORDER BY cohort_month, month_number
