-- uses: sales
WITH shares AS (
    SELECT category, seller_id, sum(line_value) AS worth,
           worth / sum(worth) OVER (PARTITION BY category) AS share
    FROM sales
    GROUP BY category, seller_id
    HAVING worth > 0
)
SELECT category, count(*) AS sellers, sum(worth)::DOUBLE AS gmv,
       first(seller_id ORDER BY worth DESC, seller_id) AS top_seller_id,
       round((100 * max(share))::DECIMAL(38, 10), 2)::DOUBLE AS top_seller_share_pct,
       sum(share * share) AS herfindahl_index
FROM shares
GROUP BY category
