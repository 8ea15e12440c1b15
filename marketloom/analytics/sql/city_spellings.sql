WITH spellings AS (
    SELECT state, city, count(*) AS addresses
    FROM (
        SELECT customer_state AS state, customer_city AS city FROM customers
        UNION ALL SELECT seller_state, seller_city FROM sellers
        UNION ALL SELECT geolocation_state, geolocation_city FROM geolocation
    )
    WHERE trim(city, ' ') <> ''
    GROUP BY state, city
)
SELECT *, upper(state) AS standard_state, trim(first(city) OVER place, ' ') AS standard_city
FROM spellings
WINDOW place AS (
    PARTITION BY upper(state), lower(strip_accents(trim(city, ' '))) ORDER BY addresses DESC, city
)
