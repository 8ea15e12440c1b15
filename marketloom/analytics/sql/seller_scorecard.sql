WITH lines AS (SELECT * FROM order_items JOIN shop_orders USING (order_id)),
ratings AS (
    SELECT seller_id, avg(review_score) AS stars
    FROM (SELECT DISTINCT seller_id, order_id FROM lines)
    JOIN reviews USING (order_id)
    WHERE review_score BETWEEN 1 AND 5
    GROUP BY seller_id
)
SELECT seller_id,
       count(DISTINCT order_id) AS orders,
       count(order_id) AS items_sold,
       coalesce(sum(price + freight_value), 0)::DOUBLE AS gmv,
       count(DISTINCT order_id) FILTER (order_status = 'canceled') AS canceled_orders,
       count(DISTINCT order_id) FILTER (order_delivered_carrier_date > shipping_limit_date)
           AS late_orders,
       round(max(stars)::DECIMAL(38, 10), 2)::DOUBLE AS avg_review_score
FROM sellers
LEFT JOIN lines USING (seller_id)
LEFT JOIN ratings USING (seller_id)
GROUP BY seller_id
