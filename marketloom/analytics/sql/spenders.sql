-- Paying buyers, with the number of people who spent more and the number of all the others.
-- uses: purchases
SELECT buyer, count(*) AS paid_orders, sum(paid) AS spend,
       rank() OVER (ORDER BY sum(paid) DESC NULLS FIRST) - 1 AS ahead,
       count(*) OVER () - 1 AS rivals
FROM purchases
WHERE has_payment
GROUP BY buyer
