-- Orders by how many days after the promised one they arrived.
SELECT order_id,
       date_diff('day', order_estimated_delivery_date, order_delivered_customer_date) AS delay,
       CASE
           WHEN delay >= 8 THEN 'late_8_plus'
           WHEN delay >= 4 THEN 'late_4_7'
           WHEN delay >= 1 THEN 'late_1_3'
           WHEN delay IS NOT NULL THEN 'on_time'
           WHEN order_delivered_customer_date IS NULL THEN 'not_delivered'
           ELSE 'no_estimate'
       END AS band
FROM shop_orders
