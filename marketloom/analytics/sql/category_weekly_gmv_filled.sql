-- uses: weekly_sales
WITH calendar AS (
    SELECT category,
           unnest(generate_series(min(week), (SELECT max(week) FROM weekly_sales), INTERVAL 7 DAY))
               ::DATE AS week
    FROM weekly_sales
    GROUP BY category
),
filled AS (
    SELECT category, week, coalesce(worth, 0) AS worth
    FROM calendar
    LEFT JOIN weekly_sales USING (category, week)
),
compared AS (
    SELECT *,
           avg(worth) OVER (series ROWS 3 PRECEDING) AS smoothed,
           nullif(lag(worth, 1) OVER series, 0) AS week_ago,
           nullif(lag(worth, 52) OVER series, 0) AS year_ago
    FROM filled
    WINDOW series AS (PARTITION BY category ORDER BY week)
)
SELECT category, week, worth::DOUBLE AS gmv,
       round(smoothed::DECIMAL(38, 6), 2)::DOUBLE AS avg_4w_gmv,
       round((100 * (worth - week_ago) / week_ago)::DECIMAL(38, 9), 2)::DOUBLE AS wow_growth_pct,
       round((100 * (worth - year_ago) / year_ago)::DECIMAL(38, 9), 2)::DOUBLE AS yoy_growth_pct
FROM compared
