-- Each updated order as its latest update describes it.
SELECT DISTINCT ON (order_id) * FROM order_updates ORDER BY updated_at DESC, update_id DESC
