-- uses: numbered_purchases, delay_bands
WITH firsts AS (
    SELECT buyer,
           if(band = 'not_delivered' AND order_status IN ('canceled', 'unavailable'), 'stopped', band)
               AS band,
           greatest(bought_at, coalesce(order_delivered_customer_date, order_estimated_delivery_date))
               ::DATE AS ended
    FROM numbered_purchases
    JOIN delay_bands USING (order_id)
    JOIN shop_orders USING (order_id)
    WHERE nth = 1
),
people AS (
    SELECT band,
           EXISTS (FROM numbered_purchases AS later
                   WHERE later.buyer = firsts.buyer AND bought_on - ended BETWEEN 1 AND 90)::INT
               AS came_back
    FROM firsts
    WHERE ended + 90 <= (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders)
)
SELECT band, count(*) AS users, sum(came_back)::BIGINT AS repeat_users,
       round((100 * avg(came_back))::DECIMAL(38, 10), 2)::DOUBLE AS repeat_rate_pct
FROM people
GROUP BY band
