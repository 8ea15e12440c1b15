-- uses: last_changes
SELECT *, NULL::BIGINT AS last_update_id, 'kept' AS action
FROM shop_orders
WHERE order_id NOT IN (SELECT order_id FROM last_changes)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, received_at), update_id,
       if(order_id IN (SELECT order_id FROM shop_orders), 'updated', 'inserted')
FROM last_changes
