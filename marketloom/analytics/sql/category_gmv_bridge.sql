-- uses: sales
WITH monthly AS (
    SELECT month, category, sum(line_value) AS worth, count(*) AS items
    FROM sales
    WHERE line_value IS NOT NULL
    GROUP BY ALL
),
compared AS (
    SELECT this.month, this.category, this.worth, earlier.worth AS earlier_worth,
           round(((this.items - earlier.items) * earlier.worth / earlier.items)::DECIMAL(38, 5), 2)
               AS from_volume
    FROM monthly AS this
    JOIN monthly AS earlier
      ON earlier.category = this.category AND earlier.month + INTERVAL 1 MONTH = this.month
)
SELECT month, category, worth::DOUBLE AS gmv, earlier_worth::DOUBLE AS prev_month_gmv,
       from_volume::DOUBLE AS volume_effect,
       (worth - earlier_worth - from_volume)::DOUBLE AS price_effect
FROM compared
