-- uses: purchases
SELECT buyer AS customer_unique_id,
       max(bought_on) AS last_order_date,
       min(date_diff('day', bought_at, (SELECT max(order_purchase_timestamp) FROM shop_orders)))
           ::INT AS recency_days,
       count(*) AS frequency,
       sum(coalesce(paid, 0))::DOUBLE AS monetary
FROM purchases
GROUP BY buyer
