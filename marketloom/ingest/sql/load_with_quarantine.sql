-- uses: csv_verdicts
WITH judged AS (
    SELECT *,
           CASE
               WHEN malformed THEN 'malformed'
               WHEN NOT readable THEN 'bad_value'
               WHEN lacks_required THEN 'null_required'
               WHEN record_key IS NOT NULL AND record_id > min(record_id) OVER rivals
                   THEN 'repeated_key'
           END AS fault
    FROM csv_verdicts
    WINDOW rivals AS (PARTITION BY delivery, table_name, record_key, readable, lacks_required)
),
roots AS (
    SELECT [delivery, table_name, contents[1]] AS id
    FROM judged
    WHERE fault IS NULL AND table_name IN ('customers', 'sellers', 'products')
),
kept_orders AS (
    SELECT [delivery, contents[1]] AS id
    FROM judged
    WHERE fault IS NULL AND table_name = 'shop_orders'
      AND [delivery, 'customers', contents[2]] IN (FROM roots)
)
SELECT record_id, delivery, table_name, coalesce(fault, 'orphan') AS reason
FROM judged
WHERE fault IS NOT NULL
   OR table_name IN ('shop_orders', 'order_items', 'payments')
      AND [delivery, contents[1]] NOT IN (FROM kept_orders)
   OR table_name = 'reviews' AND [delivery, contents[2]] NOT IN (FROM kept_orders)
   OR table_name = 'order_items' AND [delivery, 'products', contents[3]] NOT IN (FROM roots)
   OR table_name = 'order_items' AND [delivery, 'sellers', contents[4]] NOT IN (FROM roots)
