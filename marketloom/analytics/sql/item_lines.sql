-- Items of known products, with their category and value.
SELECT order_items.*,
       price + freight_value AS line_value,
       coalesce(product_category_name_english, product_category_name, 'unknown') AS category
FROM products
NATURAL LEFT JOIN category_translation
JOIN order_items ON order_items.product_id = products.product_id
