-- uses: item_lines
SELECT category, count(DISTINCT order_id) AS orders, sum(line_value)::DOUBLE AS gmv
FROM item_lines
GROUP BY category
ORDER BY gmv DESC NULLS FIRST, category
LIMIT 10
