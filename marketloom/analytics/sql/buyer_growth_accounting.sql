-- uses: cohort_purchases
WITH active AS (SELECT DISTINCT buyer, cohort_month, bought_in AS month FROM cohort_purchases),
expected AS (
    SELECT buyer, (month + INTERVAL 1 MONTH)::DATE AS month, true AS was_active FROM active
)
SELECT month,
       count(cohort_month) AS active_buyers,
       count(*) FILTER (month = cohort_month) AS new_buyers,
       count(cohort_month) FILTER (was_active) AS retained_buyers,
       count(*) FILTER (month > cohort_month AND was_active IS NULL) AS returned_buyers,
       count(*) FILTER (cohort_month IS NULL) AS lapsed_buyers
FROM active
FULL JOIN expected USING (buyer, month)
WHERE month <= (SELECT max(month) FROM active)
GROUP BY month
