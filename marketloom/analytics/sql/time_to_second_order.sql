-- uses: numbered_purchases
WITH people AS (
    SELECT min(bought_on) AS first_on, min(CASE WHEN nth = 2 THEN bought_on END) AS second_on
    FROM numbered_purchases
    GROUP BY buyer
),
durations AS (
    SELECT second_on,
           (coalesce(second_on, (SELECT max(order_purchase_timestamp)::DATE FROM shop_orders))
               - first_on)::INT AS days
    FROM people
),
counted AS (
    SELECT days,
           (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS at_risk,
           count(second_on) AS repeated,
           count(*) - count(second_on) AS censored
    FROM durations
    GROUP BY days
)
SELECT *, product(1 - repeated / at_risk) OVER (ORDER BY days) AS not_returned_share FROM counted
