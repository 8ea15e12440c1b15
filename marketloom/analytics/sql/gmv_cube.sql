-- uses: sales
SELECT month, category, region AS customer_state, count(*) AS items_sold,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_unique_id) AS buyers,
       sum(line_value)::DOUBLE AS gmv
FROM (
    SELECT *, coalesce(customer_state, 'unknown') AS region
    FROM sales
    LEFT JOIN customers USING (customer_id)
)
GROUP BY CUBE (month, category, region)
HAVING count(*) > 0
