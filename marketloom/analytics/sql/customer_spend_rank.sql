-- uses: spenders
SELECT buyer AS customer_unique_id,
       spend::DOUBLE AS total_spend,
       ahead / greatest(rivals, 1) AS pct_rank,
       (SELECT sum(spend) FROM spenders)::DOUBLE AS total_gmv
FROM spenders
