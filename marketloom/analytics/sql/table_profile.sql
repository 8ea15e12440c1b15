-- uses: declared_columns, table_row_counts
WITH records(table_name, record) AS (
    SELECT 'customers', to_json(t) FROM customers AS t
    UNION ALL SELECT 'sellers', to_json(t) FROM sellers AS t
    UNION ALL SELECT 'products', to_json(t) FROM products AS t
    UNION ALL SELECT 'category_translation', to_json(t) FROM category_translation AS t
    UNION ALL SELECT 'geolocation', to_json(t) FROM geolocation AS t
    UNION ALL SELECT 'shop_orders', to_json(t) FROM shop_orders AS t
    UNION ALL SELECT 'order_items', to_json(t) FROM order_items AS t
    UNION ALL SELECT 'payments', to_json(t) FROM payments AS t
    UNION ALL SELECT 'reviews', to_json(t) FROM reviews AS t
),
cells AS (
    SELECT table_name, column_name, json_extract_string(record, column_name) AS content,
           kind IN ('int', 'smallint', 'double', 'money') AS is_number,
           NOT is_number AND kind <> 'timestamp' AS is_text,
           if(is_number, nullif(TRY_CAST(content AS DOUBLE), 'nan'), NULL) AS number,
           if(kind = 'timestamp', TRY_CAST(content AS TIMESTAMP), NULL) AS moment
    FROM declared_columns
    LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, row_count, row_count - count(content) AS nulls,
       if(is_text, count(*) FILTER (trim(content, ' ') = ''), NULL) AS blanks,
       if(is_text, count(*) FILTER (trim(content, ' ') <> content), NULL) AS padded,
       min(number) AS least_number, max(number) AS greatest_number,
       min(moment) AS earliest, max(moment) AS latest
FROM cells
JOIN table_row_counts ON name = table_name
GROUP BY table_name, column_name, row_count, is_text
