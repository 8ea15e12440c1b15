-- uses: numbered_purchases, item_lines
WITH people AS (
    SELECT arg_min(order_id, nth) AS order_id, (max(bought_at) > min(bought_at))::INT AS came_back
    FROM numbered_purchases
    GROUP BY buyer
),
openers AS (
    SELECT order_id, arg_min(category, order_item_id) AS category FROM item_lines GROUP BY order_id
)
SELECT category, count(*) AS users, sum(came_back)::BIGINT AS repeat_users,
       round((100 * avg(came_back))::DECIMAL(38, 10), 2)::DOUBLE AS repeat_rate_pct
FROM people
LEFT JOIN openers USING (order_id)
GROUP BY category
