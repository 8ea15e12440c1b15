-- uses: order_stages
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*) AS purchased,
       sum(was_delivered)::BIGINT AS delivered,
       round((100 * avg(was_delivered))::DECIMAL(38, 10), 2)::DOUBLE AS delivery_rate_pct
FROM order_stages
GROUP BY ALL
ORDER BY month NULLS LAST
