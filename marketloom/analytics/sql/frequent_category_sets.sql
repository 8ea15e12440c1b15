-- uses: item_lines
WITH RECURSIVE contents AS (SELECT DISTINCT order_id, category FROM item_lines),
all_baskets AS (SELECT count(DISTINCT order_id) AS n FROM contents),
frequent(order_id, members) AS (
    SELECT DISTINCT order_id, []::VARCHAR[] FROM contents
    UNION ALL
    SELECT order_id, list_append(members, category)
    FROM frequent
    JOIN contents USING (order_id)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, category)
                >= (SELECT greatest(5, 0.002 * n) FROM all_baskets)
)
SELECT list_aggregate(members, 'string_agg', '|') AS categories, len(members)::INT AS set_size,
       count(*) AS orders, count(*) / (SELECT n FROM all_baskets) AS support
FROM frequent
WHERE len(members) > 0
GROUP BY members
