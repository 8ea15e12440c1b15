SELECT date_trunc('hour', updated_at) AS hour_start, order_status,
       count(DISTINCT update_id) AS updates,
       count(DISTINCT update_id) FILTER (received_at > updated_at + INTERVAL 1 HOUR) AS late_updates
FROM order_updates
GROUP BY ALL
