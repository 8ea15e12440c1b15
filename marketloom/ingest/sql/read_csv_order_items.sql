-- uses: csv_verdicts
SELECT record_id, delivery, readable,
       contents[1] AS order_id,
       TRY_CAST(contents[2] AS INT) AS order_item_id,
       contents[3] AS product_id,
       contents[4] AS seller_id,
       TRY_CAST(trim(contents[5]) AS TIMESTAMP) AS shipping_limit_date,
       TRY_CAST(trim(contents[6]) AS DECIMAL(18, 2))::DOUBLE AS price,
       TRY_CAST(trim(contents[7]) AS DECIMAL(18, 2))::DOUBLE AS freight_value
FROM csv_verdicts
WHERE table_name = 'order_items'
