WITH billed AS (
    SELECT order_id, sum(price + freight_value) AS due,
           bool_or(price IS NULL OR freight_value IS NULL) AS blank
    FROM order_items
    GROUP BY order_id
),
received AS (
    SELECT order_id, sum(payment_value) AS taken, bool_or(payment_value IS NULL) AS blank
    FROM payments
    GROUP BY order_id
)
SELECT order_id, due::DOUBLE AS item_gmv, taken::DOUBLE AS paid,
       (taken - due)::DOUBLE AS difference,
       CASE
           WHEN billed.blank IS NULL THEN 'no_items'
           WHEN received.blank IS NULL THEN 'no_payments'
           WHEN billed.blank OR received.blank THEN 'null_amount'
           WHEN taken > due THEN 'overpaid'
           WHEN taken < due THEN 'underpaid'
       END AS issue
FROM shop_orders
LEFT JOIN billed USING (order_id)
LEFT JOIN received USING (order_id)
WHERE issue IS NOT NULL
