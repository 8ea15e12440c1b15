-- uses: purchase_intervals
SELECT repeat_orders, repeat_buyers, round(COLUMNS('days')::DECIMAL(38, 10), 1)::DOUBLE
FROM (
    SELECT count(gap) AS repeat_orders,
           count(DISTINCT buyer) AS repeat_buyers,
           avg(gap) AS avg_days_between_orders,
           median(gap) AS median_days_between_orders,
           min(gap) AS min_days,
           max(gap) AS max_days
    FROM purchase_intervals AS gaps(buyer, order_id, bought_at, bought_before, gap)
)
