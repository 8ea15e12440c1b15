-- Value and items sold per week and category.
-- uses: sales
SELECT week, category, sum(line_value) AS worth, count(*) AS items_sold
FROM sales
GROUP BY week, category
