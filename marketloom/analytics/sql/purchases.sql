-- One row per order that has a buyer, with what was paid for it.
SELECT customers.customer_unique_id AS buyer,
       shop_orders.order_id,
       order_purchase_timestamp AS bought_at,
       CAST(order_purchase_timestamp AS DATE) AS bought_on,
       CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS bought_in,
       till.order_id IS NOT NULL AS has_payment,
       till.paid
FROM shop_orders
JOIN customers ON customers.customer_id = shop_orders.customer_id
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM payments GROUP BY order_id) AS till
       ON till.order_id = shop_orders.order_id
