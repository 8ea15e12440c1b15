-- uses: weekly_sales
SELECT this.week, this.category, this.worth::DOUBLE AS gmv, this.items_sold,
       prior_week.worth::DOUBLE AS prev_week_gmv,
       round((100 * (this.worth - prior_week.worth) / nullif(prior_week.worth, 0))
           ::DECIMAL(38, 9), 2)::DOUBLE AS wow_growth_pct
FROM weekly_sales AS this
ASOF LEFT JOIN weekly_sales AS prior_week
     ON prior_week.category = this.category AND prior_week.week < this.week
ORDER BY this.week, this.worth DESC NULLS FIRST, this.category
