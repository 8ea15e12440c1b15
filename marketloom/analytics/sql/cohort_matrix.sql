-- uses: cohort_retention
SELECT cohort_month, COLUMNS('^(\d+)$') AS "month_\1"
FROM (
    PIVOT cohort_retention
    ON month_number IN (0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11,
                        12, 13, 14, 15, 16, 17, 18, 19, 20, 21, 22, 23)
    USING max(retention_pct)
    GROUP BY cohort_month
)
ORDER BY cohort_month
