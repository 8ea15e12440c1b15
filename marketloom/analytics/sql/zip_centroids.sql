WITH readings(zip_code_prefix, y, x, city) AS (
    SELECT * FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
),
centres AS (
    SELECT zip_code_prefix, count(*) AS points, median(y) AS lat, median(x) AS lng
    FROM (SELECT DISTINCT zip_code_prefix, y, x FROM readings)
    WHERE NOT isnan(x + y) AND abs(y) <= 90 AND abs(x) <= 180 AND NOT (y = 0 AND x = 0)
    GROUP BY zip_code_prefix
),
cities AS (
    SELECT zip_code_prefix, city
    FROM readings
    WHERE city IS NOT NULL
    GROUP BY zip_code_prefix, city
    QUALIFY row_number() OVER (PARTITION BY zip_code_prefix ORDER BY count(*) DESC, city) = 1
)
SELECT zip_code_prefix, samples, coalesce(points, 0) AS points, lat, lng, city
FROM (SELECT zip_code_prefix, count(*) AS samples FROM readings GROUP BY zip_code_prefix)
LEFT JOIN centres USING (zip_code_prefix)
LEFT JOIN cities USING (zip_code_prefix)
