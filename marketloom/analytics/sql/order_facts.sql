SELECT o.order_id, order_status, customer_unique_id, customer_state,
       CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS item_count,
       (SELECT sum(price + freight_value) FROM order_items WHERE order_id = o.order_id)::DOUBLE
           AS item_gmv,
       (SELECT sum(payment_value) FROM payments WHERE order_id = o.order_id)::DOUBLE AS paid,
       (
           SELECT review_score
           FROM reviews
           WHERE order_id = o.order_id
           ORDER BY review_answer_timestamp DESC NULLS LAST, review_id DESC
           LIMIT 1
       ) AS review_score
FROM shop_orders AS o
LEFT JOIN customers USING (customer_id)
