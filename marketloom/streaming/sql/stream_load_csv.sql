-- uses: declared_columns, csv_verdicts
SELECT delivery, table_name, file_name,
       count(*) FILTER (readable) AS staged,
       count(*) FILTER (NOT readable) AS quarantined,
       coalesce(sum(len(contents) - list_count(contents)), 0)::BIGINT AS null_fields
FROM csv_records
LEFT JOIN (SELECT record_id, readable, contents FROM csv_verdicts) USING (record_id)
WHERE table_name IN (SELECT table_name FROM declared_columns)
GROUP BY ALL
