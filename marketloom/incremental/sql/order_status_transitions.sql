-- uses: order_status_history
WITH stays AS (
    SELECT order_status AS from_status,
           lead(order_status) OVER (PARTITION BY order_id ORDER BY version) AS to_status,
           (epoch_us(valid_to) - epoch_us(valid_from)) / 3600e6 AS stay
    FROM order_status_history
)
SELECT from_status, to_status, count(*) AS changes,
       round((100 * count(*) / sum(count(*)) OVER (PARTITION BY from_status))::DECIMAL(38, 10), 2)
           ::DOUBLE AS share_pct,
       quantile_cont(stay, 0.5) AS median_hours, quantile_cont(stay, 0.9) AS p90_hours
FROM stays
WHERE stay IS NOT NULL
GROUP BY from_status, to_status
