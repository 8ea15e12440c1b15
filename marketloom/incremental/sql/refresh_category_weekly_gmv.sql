-- uses: weekly_sales, item_lines, merge_order_updates
WITH rebuilt AS (
    SELECT CAST(date_trunc('week', order_purchase_timestamp) AS DATE) AS week, category,
           sum(line_value) AS worth, count(*) AS items_sold
    FROM item_lines
    JOIN merge_order_updates USING (order_id)
    WHERE week IS NOT NULL AND order_status <> 'canceled' AND order_status <> 'unavailable'
    GROUP BY ALL
)
SELECT week, category,
       weekly_sales.worth::DOUBLE AS old_gmv,
       coalesce(weekly_sales.items_sold, 0) AS old_items_sold,
       rebuilt.worth::DOUBLE AS gmv, coalesce(rebuilt.items_sold, 0) AS items_sold
FROM weekly_sales
FULL JOIN rebuilt USING (week, category)
