-- uses: spenders
SELECT ahead + 1 AS rank, buyer AS customer_unique_id, paid_orders AS orders,
       spend::DOUBLE AS total_spend
FROM spenders
ORDER BY ahead, buyer
LIMIT 20
