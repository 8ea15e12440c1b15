WITH mix AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month, payment_type,
           count(*) AS payment_count, count(DISTINCT order_id) AS orders,
           coalesce(sum(payment_value), 0) AS taken, avg(payment_installments) AS installments
    FROM payments
    JOIN shop_orders USING (order_id)
    GROUP BY ALL
)
SELECT month, payment_type, payment_count, orders, taken::DOUBLE AS paid,
       round((100 * taken / nullif(sum(taken) OVER (PARTITION BY month), 0))::DECIMAL(38, 10), 2)
           ::DOUBLE AS share_pct,
       round(installments::DECIMAL(38, 10), 2)::DOUBLE AS avg_installments
FROM mix
