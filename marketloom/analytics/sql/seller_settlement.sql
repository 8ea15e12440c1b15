WITH totals AS (
    SELECT order_id, (100 * sum(payment_value))::HUGEINT AS cents
    FROM payments WHERE payment_value IS NOT NULL GROUP BY order_id
),
claims AS (
    SELECT order_id, date_trunc('month', order_purchase_timestamp)::DATE AS month, cents, seller_id,
           greatest(100 * sum(price + freight_value), 0)::HUGEINT AS worth
    FROM shop_orders JOIN totals USING (order_id) LEFT JOIN order_items USING (order_id)
    GROUP BY ALL
),
weighted AS (SELECT *, if(max(worth) OVER (PARTITION BY order_id) = 0, 1, worth) AS weight FROM claims),
shares AS (
    SELECT *, (cents * weight % whole + whole) % whole AS remainder,
           (cents * weight - remainder) // whole AS share
    FROM (SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole FROM weighted)
),
ledger AS (
    SELECT month, seller_id,
           share + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, seller_id)
                    <= cents - sum(share) OVER (PARTITION BY order_id))::INT AS amount
    FROM shares
)
SELECT month, seller_id, count(*) AS orders, sum(amount) / 100 AS allocated FROM ledger GROUP BY ALL
