-- Orders with a 0 or 1 for each stage of the funnel.
SELECT *,
       (order_approved_at IS NOT NULL)::INT AS was_approved,
       (order_delivered_carrier_date IS NOT NULL)::INT AS was_shipped,
       (order_delivered_customer_date IS NOT NULL)::INT AS was_delivered,
       (order_status IS NOT DISTINCT FROM 'canceled')::INT AS was_canceled
FROM shop_orders
