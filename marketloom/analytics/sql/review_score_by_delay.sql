-- uses: delay_bands
SELECT band, count(*) AS review_count,
       round(avg(review_score)::DECIMAL(38, 10), 2)::DOUBLE AS avg_score,
       round((100 * avg((review_score < 3)::INT))::DECIMAL(38, 10), 2)::DOUBLE AS low_score_pct
FROM reviews
JOIN delay_bands USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY band
