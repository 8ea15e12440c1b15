-- uses: purchases
WITH inactive AS (
    SELECT buyer FROM purchases GROUP BY buyer
    HAVING max(bought_on) + 365 < (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders)
),
their_records AS (SELECT customer_id FROM customers WHERE customer_unique_id IN (FROM inactive)),
their_orders AS (SELECT order_id FROM shop_orders WHERE customer_id IN (FROM their_records)),
counts(table_name, stored, erased) AS (
    SELECT 'customers', count(*), (SELECT count(*) FROM their_records) FROM customers
    UNION ALL SELECT 'shop_orders', count(*), (SELECT count(*) FROM their_orders) FROM shop_orders
    UNION ALL
    SELECT 'order_items', count(*), count(*) FILTER (order_id IN (FROM their_orders)) FROM order_items
    UNION ALL
    SELECT 'payments', count(*), count(*) FILTER (order_id IN (FROM their_orders)) FROM payments
    UNION ALL
    SELECT 'reviews', count(*), count(*) FILTER (order_id IN (FROM their_orders)) FROM reviews
)
SELECT 1 AS run_no, table_name, stored AS rows_before, erased AS rows_erased,
       stored - erased AS rows_after
FROM counts
UNION ALL SELECT 2, table_name, stored - erased, 0, stored - erased FROM counts
