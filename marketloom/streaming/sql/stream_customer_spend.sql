-- uses: purchases
SELECT buyer AS customer_unique_id, count(*) AS orders, sum(paid)::DOUBLE AS total_spend,
       max(bought_on) AS last_order_date
FROM purchases
WHERE has_payment
GROUP BY buyer
