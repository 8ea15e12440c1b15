-- uses: numbered_purchases, item_lines
WITH contents AS (SELECT DISTINCT order_id, category FROM item_lines),
sequence AS (
    SELECT order_id, lag(order_id) OVER (PARTITION BY buyer ORDER BY nth) AS earlier_id
    FROM numbered_purchases
    SEMI JOIN contents USING (order_id)
),
steps AS (
    SELECT earlier.category AS from_category, later.category AS to_category
    FROM sequence
    JOIN contents AS earlier ON earlier.order_id = sequence.earlier_id
    JOIN contents AS later ON later.order_id = sequence.order_id
)
SELECT from_category, to_category, count(*) AS orders,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY from_category))::DECIMAL(38, 10), 2)
           ::DOUBLE AS share_pct
FROM steps
GROUP BY from_category, to_category
