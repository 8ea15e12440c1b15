-- The nine tables' columns in order. A type is a text length or the name of another type, and a
-- role is "key" (part of the primary key) or "required".
SELECT *, count(*) OVER (PARTITION BY table_name) AS width
FROM (VALUES
    ('customers', 1, 'customer_id', '64', 'key', NULL),
    ('customers', 2, 'customer_unique_id', '64', 'required', NULL),
    ('customers', 3, 'customer_zip_code_prefix', '16', NULL, NULL),
    ('customers', 4, 'customer_city', '128', NULL, NULL),
    ('customers', 5, 'customer_state', '2', NULL, NULL),
    ('sellers', 1, 'seller_id', '64', 'key', NULL),
    ('sellers', 2, 'seller_zip_code_prefix', '16', NULL, NULL),
    ('sellers', 3, 'seller_city', '128', NULL, NULL),
    ('sellers', 4, 'seller_state', '2', NULL, NULL),
    ('products', 1, 'product_id', '64', 'key', NULL),
    ('products', 2, 'product_category_name', '128', NULL, NULL),
    ('products', 3, 'product_name_lenght', 'int', NULL, NULL),
    ('products', 4, 'product_description_lenght', 'int', NULL, NULL),
    ('products', 5, 'product_photos_qty', 'int', NULL, NULL),
    ('products', 6, 'product_weight_g', 'int', NULL, NULL),
    ('products', 7, 'product_length_cm', 'int', NULL, NULL),
    ('products', 8, 'product_height_cm', 'int', NULL, NULL),
    ('products', 9, 'product_width_cm', 'int', NULL, NULL),
    ('category_translation', 1, 'product_category_name', '128', 'key', NULL),
    ('category_translation', 2, 'product_category_name_english', '128', NULL, NULL),
    ('geolocation', 1, 'geolocation_zip_code_prefix', '16', NULL, NULL),
    ('geolocation', 2, 'geolocation_lat', 'double', NULL, NULL),
    ('geolocation', 3, 'geolocation_lng', 'double', NULL, NULL),
    ('geolocation', 4, 'geolocation_city', '128', NULL, NULL),
    ('geolocation', 5, 'geolocation_state', '2', NULL, NULL),
    ('shop_orders', 1, 'order_id', '64', 'key', NULL),
    ('shop_orders', 2, 'customer_id', '64', 'required', 'customers'),
    ('shop_orders', 3, 'order_status', '32', NULL, NULL),
    ('shop_orders', 4, 'order_purchase_timestamp', 'timestamp', NULL, NULL),
    ('shop_orders', 5, 'order_approved_at', 'timestamp', NULL, NULL),
    ('shop_orders', 6, 'order_delivered_carrier_date', 'timestamp', NULL, NULL),
    ('shop_orders', 7, 'order_delivered_customer_date', 'timestamp', NULL, NULL),
    ('shop_orders', 8, 'order_estimated_delivery_date', 'timestamp', NULL, NULL),
    ('order_items', 1, 'order_id', '64', 'key', 'shop_orders'),
    ('order_items', 2, 'order_item_id', 'int', 'key', NULL),
    ('order_items', 3, 'product_id', '64', 'required', 'products'),
    ('order_items', 4, 'seller_id', '64', 'required', 'sellers'),
    ('order_items', 5, 'shipping_limit_date', 'timestamp', NULL, NULL),
    ('order_items', 6, 'price', 'money', NULL, NULL),
    ('order_items', 7, 'freight_value', 'money', NULL, NULL),
    ('payments', 1, 'order_id', '64', 'key', 'shop_orders'),
    ('payments', 2, 'payment_sequential', 'int', 'key', NULL),
    ('payments', 3, 'payment_type', '32', NULL, NULL),
    ('payments', 4, 'payment_installments', 'int', NULL, NULL),
    ('payments', 5, 'payment_value', 'money', NULL, NULL),
    ('reviews', 1, 'review_id', '64', 'key', NULL),
    ('reviews', 2, 'order_id', '64', 'key', 'shop_orders'),
    ('reviews', 3, 'review_score', 'smallint', NULL, NULL),
    ('reviews', 4, 'review_comment_title', 'text', NULL, NULL),
    ('reviews', 5, 'review_comment_message', 'text', NULL, NULL),
    ('reviews', 6, 'review_creation_date', 'timestamp', NULL, NULL),
    ('reviews', 7, 'review_answer_timestamp', 'timestamp', NULL, NULL)
) AS declared(table_name, place, column_name, kind, duty, parent)
