-- uses: numbered_purchases
WITH calendar AS (
    SELECT unnest(generate_series(min(bought_on), max(bought_on), INTERVAL 1 DAY))::DATE AS day
    FROM numbered_purchases
)
SELECT day,
       count(CASE WHEN bought_on = day AND nth = 1 THEN buyer END) AS new_buyers,
       count(DISTINCT CASE WHEN bought_on = day THEN buyer END) AS active_1d,
       count(DISTINCT CASE WHEN bought_on > day - 7 THEN buyer END) AS active_7d,
       count(DISTINCT buyer) AS active_30d
FROM calendar
LEFT JOIN numbered_purchases ON bought_on BETWEEN day - 29 AND day
GROUP BY day
