-- uses: expected_columns, csv_cells
WITH orphans AS (
    SELECT child.*
    FROM csv_cells AS child
    ANTI JOIN (SELECT * FROM csv_cells WHERE place = 1) AS id
           ON id.delivery = child.delivery AND id.table_name = child.parent
          AND id.content = child.content
    WHERE child.parent IS NOT NULL
)
SELECT delivery, table_name, column_name AS rule, count(content) AS violations,
       count(DISTINCT content) AS missing_parents
FROM expected_columns
LEFT JOIN orphans USING (delivery, table_name, column_name)
WHERE expected_columns.parent IS NOT NULL
GROUP BY ALL
