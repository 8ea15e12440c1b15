-- uses: weekly_sales
SELECT week, category, worth::DOUBLE AS gmv, items_sold FROM weekly_sales
