-- uses: sold_orders
WITH calendar AS (
    SELECT unnest(generate_series(min(sold_on), max(sold_on), INTERVAL 1 DAY))::DATE AS day
    FROM sold_orders
)
SELECT day,
       count(order_id) AS open_orders,
       count(CASE WHEN coalesce(order_delivered_carrier_date::DATE > day, true) THEN order_id END)
           AS not_shipped,
       count(CASE WHEN order_estimated_delivery_date::DATE < day THEN order_id END) AS overdue
FROM calendar
LEFT JOIN sold_orders
       ON sold_on <= day AND coalesce(order_delivered_customer_date::DATE, 'infinity') > day
GROUP BY day
