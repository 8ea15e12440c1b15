-- The orders that count as sales.
SELECT *,
       CAST(order_purchase_timestamp AS DATE) AS sold_on,
       CAST(date_trunc('week', sold_on) AS DATE) AS week,
       CAST(date_trunc('month', sold_on) AS DATE) AS month
FROM shop_orders
WHERE sold_on IS NOT NULL AND order_status <> 'canceled' AND order_status <> 'unavailable'
