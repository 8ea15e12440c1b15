WITH steps AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
           unnest(['approve', 'ship', 'deliver']) AS step,
           unnest([
               epoch_us(order_approved_at) - epoch_us(order_purchase_timestamp),
               epoch_us(order_delivered_carrier_date) - epoch_us(order_approved_at),
               epoch_us(order_delivered_customer_date) - epoch_us(order_delivered_carrier_date)
           ]) / 3600e6 AS took
    FROM shop_orders
)
SELECT month, step,
       count(*) AS orders,
       count(CASE WHEN took < 0 THEN 1 END) AS out_of_order,
       quantile_cont(CASE WHEN took >= 0 THEN took END, 0.5) AS median_hours,
       quantile_cont(CASE WHEN took >= 0 THEN took END, 0.9) AS p90_hours
FROM steps
WHERE month IS NOT NULL AND took IS NOT NULL
GROUP BY month, step
