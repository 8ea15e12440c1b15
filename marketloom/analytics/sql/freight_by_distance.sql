-- uses: zip_centroids
WITH routed AS (
    SELECT freight_value,
           sin(radians(a.lat)) * sin(radians(b.lat))
               + cos(radians(a.lat)) * cos(radians(b.lat)) * cos(radians(a.lng - b.lng)) AS cosine
    FROM order_items
    LEFT JOIN sellers USING (seller_id)
    LEFT JOIN shop_orders USING (order_id)
    LEFT JOIN customers USING (customer_id)
    LEFT JOIN zip_centroids AS a ON a.zip_code_prefix = seller_zip_code_prefix
    LEFT JOIN zip_centroids AS b ON b.zip_code_prefix = customer_zip_code_prefix
)
SELECT (floor(6371 * acos(cosine / greatest(abs(cosine), 1)) / 100) * 100)::INT AS band_km,
       count(*) AS items_sold,
       sum(freight_value)::DOUBLE AS freight,
       round(avg(freight_value)::DECIMAL(38, 10), 2)::DOUBLE AS avg_freight
FROM routed
GROUP BY band_km
