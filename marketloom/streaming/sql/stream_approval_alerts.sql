SELECT order_id,
       min(updated_at) FILTER (order_status = 'created') AS created_at,
       created_at + INTERVAL 48 HOUR AS deadline,
       min(updated_at) FILTER (
           order_approved_at IS NOT NULL OR order_status IN ('canceled', 'unavailable')
       ) AS resolved_at
FROM order_updates
GROUP BY order_id
HAVING deadline < (SELECT max(updated_at) FROM order_updates)
   AND coalesce(resolved_at > deadline, true)
