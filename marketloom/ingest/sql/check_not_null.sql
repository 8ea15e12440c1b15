-- uses: expected_columns, csv_cells
SELECT delivery, table_name, column_name AS rule, count(record_id) AS violations
FROM expected_columns
LEFT JOIN (SELECT * FROM csv_cells WHERE content IS NULL) USING (delivery, table_name, column_name)
WHERE expected_columns.duty IS NOT NULL
GROUP BY ALL
