-- uses: last_changes
SELECT CAST(order_purchase_timestamp AS DATE) AS day,
       count(*) AS purchased,
       count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS shipped,
       count(order_delivered_customer_date) AS delivered,
       count(CASE WHEN order_status = 'canceled' THEN 1 END) AS canceled
FROM last_changes
GROUP BY day
