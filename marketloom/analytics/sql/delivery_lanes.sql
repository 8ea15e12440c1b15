WITH shipments AS (
    SELECT DISTINCT order_id, seller_state, customer_state,
           (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
               AS took,
           (order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE)::INT
               AS on_time
    FROM order_items
    JOIN shop_orders USING (order_id)
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN customers USING (customer_id)
    WHERE took >= 0
)
SELECT seller_state, customer_state, count(*) AS orders,
       round((100 * avg(on_time))::DECIMAL(38, 10), 2)::DOUBLE AS on_time_pct,
       quantile_cont(took, 0.5) AS median_days, quantile_cont(took, 0.9) AS p90_days
FROM shipments
GROUP BY seller_state, customer_state
