-- uses: order_stages
SELECT customer_state,
       count(*) AS purchased,
       sum(was_approved)::BIGINT AS approved,
       sum(was_shipped)::BIGINT AS shipped,
       sum(was_delivered)::BIGINT AS delivered,
       sum(was_canceled)::BIGINT AS canceled,
       round((100 * avg(was_delivered))::DECIMAL(38, 10), 2)::DOUBLE AS overall_conversion_pct,
       round((100 * avg(was_canceled))::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_pct
FROM order_stages
LEFT JOIN customers USING (customer_id)
GROUP BY customer_state
