-- A delivery is sound exactly if the lenient load would set nothing aside.
-- uses: expected_columns, load_with_quarantine
WITH sizes AS (
    SELECT delivery, table_name, count(DISTINCT file_name) AS files,
           count(nullif(record_no, 0)) AS data_records
    FROM (SELECT DISTINCT delivery, table_name FROM expected_columns)
    LEFT JOIN csv_records USING (delivery, table_name)
    GROUP BY ALL
),
decided AS (
    SELECT *,
           CASE
               WHEN min(files) OVER (PARTITION BY delivery) = 0 THEN 'missing_files'
               WHEN delivery IN (SELECT delivery FROM load_with_quarantine) THEN 'rejected'
               ELSE 'loaded'
           END AS outcome
    FROM sizes
)
SELECT delivery, table_name, files, outcome, if(outcome = 'loaded', data_records, 0) AS row_count
FROM decided
