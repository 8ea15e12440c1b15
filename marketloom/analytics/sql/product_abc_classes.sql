WITH valued AS (
    SELECT product_id, sum(price + freight_value) AS worth
    FROM order_items
    GROUP BY product_id
    HAVING worth > 0
),
placed AS (
    SELECT *,
           rank() OVER (ORDER BY worth DESC) AS rank,
           sum(worth) OVER (ORDER BY worth DESC) AS with_ties,
           with_ties - sum(worth) OVER (PARTITION BY worth) AS ahead,
           sum(worth) OVER () AS total
    FROM valued
)
SELECT product_id, worth::DOUBLE AS gmv, rank,
       round((100 * with_ties / total)::DECIMAL(38, 10), 2)::DOUBLE AS cumulative_share_pct,
       CASE WHEN ahead < 0.80 * total THEN 'A' WHEN ahead < 0.95 * total THEN 'B' ELSE 'C' END
           AS abc_class
FROM placed
