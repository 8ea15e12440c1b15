-- Dated purchases, each in its buyer's cohort.
-- uses: purchases
SELECT *,
       date_diff('month', cohort_month, bought_in)::INT AS month_number,
       count(DISTINCT buyer) OVER (PARTITION BY cohort_month) AS cohort_users
FROM (
    SELECT *, min(bought_in) OVER (PARTITION BY buyer) AS cohort_month
    FROM purchases
    WHERE bought_at IS NOT NULL
)
