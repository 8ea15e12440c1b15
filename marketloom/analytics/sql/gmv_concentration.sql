-- uses: spenders
SELECT *,
       round((100 * COLUMNS('top_(\d+)_pct_gmv') / nullif(total_gmv, 0))::DECIMAL(38, 10), 2)
           ::DOUBLE AS "top_\1_pct_share"
FROM (
    SELECT sum(CASE WHEN 20 * ahead <= rivals THEN spend END)::DOUBLE AS top_5_pct_gmv,
           sum(CASE WHEN 10 * ahead <= rivals THEN spend END)::DOUBLE AS top_10_pct_gmv,
           sum(CASE WHEN 5 * ahead <= rivals THEN spend END)::DOUBLE AS top_20_pct_gmv,
           sum(CASE WHEN 2 * ahead <= rivals THEN spend END)::DOUBLE AS top_50_pct_gmv,
           sum(spend)::DOUBLE AS total_gmv
    FROM spenders
)
