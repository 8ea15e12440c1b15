-- One row per field of a well-formed record: its declaration, its content and whether it is valid.
-- uses: declared_columns, csv_data_records
WITH written AS (
    SELECT record_id, delivery, table_name, generate_subscripts(pieces, 1) AS place,
           left(unnest(pieces), -1) AS piece
    FROM csv_data_records
),
unquoted AS (
    SELECT *,
           CASE WHEN piece LIKE '"%'
                THEN regexp_replace(replace(piece[2:-2], '""', '"'), '\r\n|\r', chr(10), 'g')
                ELSE nullif(piece, '') END AS content,
           trim(content, ' ') AS bare
    FROM written
)
SELECT *,
       regexp_full_match(bare, '[+-]?[0-9]+') AS is_whole,
       regexp_full_match(bare, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number,
       regexp_full_match(bare, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
           AS is_moment,
       content IS NULL OR coalesce(CASE kind
           WHEN 'text' THEN true
           WHEN 'int' THEN is_whole AND TRY_CAST(bare AS INT) IS NOT NULL
           WHEN 'smallint' THEN is_whole AND TRY_CAST(bare AS SMALLINT) IS NOT NULL
           WHEN 'double' THEN is_number AND isfinite(TRY_CAST(bare AS DOUBLE))
           WHEN 'money' THEN is_number AND abs(TRY_CAST(bare AS DECIMAL(18, 2))) < 10000000000
           WHEN 'timestamp' THEN is_moment AND year(TRY_CAST(bare AS TIMESTAMP)) > 0
           ELSE length(content) <= TRY_CAST(kind AS INT)
       END, false) AS is_valid
FROM unquoted
JOIN declared_columns USING (table_name, place)
