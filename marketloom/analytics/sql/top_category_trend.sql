-- uses: top_categories, category_weekly_gmv
SELECT category_rank, category_weekly_gmv.*
FROM category_weekly_gmv
JOIN (
    SELECT category,
           (row_number() OVER (ORDER BY gmv DESC NULLS FIRST, category))::INT AS category_rank
    FROM top_categories
) USING (category)
ORDER BY category_rank, week
