-- The data records of the nine tables, with their fields as written; null if malformed.
-- uses: declared_columns
SELECT * EXCLUDE (pieces, width),
       CASE WHEN len(pieces) = width AND array_to_string(pieces, '') = record_text || ','
            THEN pieces END AS pieces
FROM (
    SELECT *, regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",\r\n]*),') AS pieces
    FROM csv_records
    JOIN (SELECT DISTINCT table_name, width FROM declared_columns) USING (table_name)
    WHERE record_no <> 0
)
