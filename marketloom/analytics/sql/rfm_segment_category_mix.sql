-- uses: purchases, rfm_users, item_lines
SELECT segment, category, count(DISTINCT buyer) AS buyers, count(*) AS items_sold,
       sum(line_value)::DOUBLE AS gmv
FROM item_lines
JOIN purchases USING (order_id)
JOIN rfm_users ON customer_unique_id = buyer
GROUP BY segment, category
