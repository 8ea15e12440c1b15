-- uses: product_pairs
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM product_pairs
    WHERE least(confidence_ab, confidence_ba) >= 0.05
),
reachable(product_id, relative_id) AS (
    SELECT product_id, product_id FROM order_items
    UNION
    SELECT product_id, there FROM reachable JOIN links ON here = relative_id
)
SELECT product_id, min(relative_id) AS family_id, count(*) AS family_size
FROM reachable
GROUP BY product_id
