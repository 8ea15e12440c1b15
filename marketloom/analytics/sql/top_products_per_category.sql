-- uses: sales
WITH valued AS (
    SELECT month, category, product_id, count(*) AS items_sold,
           coalesce(sum(line_value), 0)::DOUBLE AS gmv
    FROM sales
    GROUP BY ALL
)
SELECT month, category,
       (row_number() OVER (PARTITION BY month, category ORDER BY gmv DESC, product_id))::INT
           AS place,
       product_id, items_sold, gmv
FROM valued
QUALIFY place <= 5
