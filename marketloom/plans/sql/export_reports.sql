-- uses: funnel, funnel_monthly, cohort_retention, rfm_users, rfm_summary, repeat_intervals
-- uses: repeat_rate, gmv_concentration, top_customers, category_weekly_gmv, top_categories
SELECT name, row_count, round(total, 2)::DOUBLE AS total
FROM (
    SELECT 'funnel' AS name, count(*) AS row_count, sum(purchased) AS total FROM funnel
    UNION ALL SELECT 'funnel_monthly', count(*), sum(delivered) FROM funnel_monthly
    UNION ALL SELECT 'cohort_retention', count(*), sum(retained_users) FROM cohort_retention
    UNION ALL SELECT 'rfm_users', count(*), sum(monetary) FROM rfm_users
    UNION ALL SELECT 'rfm_summary', count(*), sum(users) FROM rfm_summary
    UNION ALL SELECT 'repeat_intervals', count(*), sum(repeat_orders) FROM repeat_intervals
    UNION ALL SELECT 'repeat_rate', count(*), sum(repeat_users) FROM repeat_rate
    UNION ALL SELECT 'gmv_concentration', count(*), sum(top_20_pct_gmv) FROM gmv_concentration
    UNION ALL SELECT 'gmv_top20', count(*), sum(total_spend) FROM top_customers
    UNION ALL SELECT 'category_weekly_gmv', count(*), sum(gmv) FROM category_weekly_gmv
    UNION ALL SELECT 'category_top10', count(*), sum(gmv) FROM top_categories
)
