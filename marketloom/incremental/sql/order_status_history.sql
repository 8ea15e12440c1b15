-- Within a run, an update's place in its order and its place among that status rise together.
WITH islands AS (
    SELECT *,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id)
           - row_number() OVER (PARTITION BY order_id, order_status ORDER BY updated_at, update_id)
               AS island,
           row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) AS place
    FROM (SELECT DISTINCT * FROM order_updates)
),
runs AS (
    SELECT order_id, order_status, min(place) AS place, min(updated_at) AS valid_from,
           count(*) AS updates
    FROM islands
    GROUP BY order_id, order_status, island
)
SELECT order_id, (row_number() OVER history)::INT AS version, order_status, valid_from,
       lead(valid_from) OVER history AS valid_to, updates
FROM runs
WINDOW history AS (PARTITION BY order_id ORDER BY place)
