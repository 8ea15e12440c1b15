-- uses: cohort_purchases
SELECT cohort_month, bought_in AS order_month, buyer AS customer_unique_id, month_number
FROM cohort_purchases
