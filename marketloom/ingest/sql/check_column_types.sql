-- uses: expected_columns, csv_data_records, csv_cells
SELECT delivery, table_name, rule, sum(broken)::BIGINT AS violations
FROM (
    SELECT delivery, table_name, unnest([column_name, 'record_shape']) AS rule, 0 AS broken
    FROM expected_columns
    UNION ALL
    SELECT delivery, table_name, 'record_shape', 1 FROM csv_data_records WHERE pieces IS NULL
    UNION ALL
    SELECT delivery, table_name, column_name, 1 FROM csv_cells WHERE NOT is_valid
)
GROUP BY ALL
