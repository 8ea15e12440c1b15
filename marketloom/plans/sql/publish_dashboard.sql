-- uses: export_reports, cohort_retention, rfm_users_preview
SELECT sheet AS name, row_count, column_count, total
FROM (VALUES
    ('funnel', 'funnel', 10),
    ('funnel_monthly', 'funnel_monthly', 4),
    ('rfm_summary', 'rfm_summary', 6),
    ('repeat_intervals', 'repeat_intervals', 6),
    ('repeat_rate', 'repeat_rate', 3),
    ('gmv_concentration', 'gmv_concentration', 9),
    ('top_20_customers', 'gmv_top20', 4),
    ('category_weekly_gmv', 'category_weekly_gmv', 6),
    ('top_10_categories', 'category_top10', 3)
) AS sheets(sheet, name, column_count)
JOIN export_reports USING (name)
UNION ALL
SELECT 'cohort_retention', count(DISTINCT cohort_month), (1 + count(DISTINCT month_number))::INT,
       round(sum(CASE WHEN month_number = 1 THEN retention_pct END), 2)
FROM cohort_retention
UNION ALL
SELECT 'rfm_users', count(*), 9, round(sum(monetary), 2) FROM rfm_users_preview
