-- uses: category_weekly_gmv_filled
WITH judged AS (
    SELECT *, count(*) OVER history AS known, median(cents) OVER history AS usual,
           mad(cents) OVER history AS deviation, list(cents) OVER history AS earlier
    FROM (SELECT category, week, gmv, round(gmv * 100) AS cents FROM category_weekly_gmv_filled)
    WINDOW history AS (
        PARTITION BY category ORDER BY week ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING
    )
)
SELECT category, week, gmv, usual / 100 AS usual_gmv,
       coalesce(0.6745 * (cents - usual) / nullif(deviation, 0),
                0.7979 * (cents - usual) / nullif(list_avg([abs(x - usual) FOR x IN earlier]), 0))
           AS score
FROM judged
WHERE known = 13 AND coalesce(abs(score) > 3.5, cents <> usual)
