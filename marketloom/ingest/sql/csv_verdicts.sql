-- Each data record with its contents, if they are readable, and its primary key, if it is usable.
-- uses: csv_data_records, csv_cells
WITH judged AS (
    SELECT record_id,
           CASE WHEN bool_and(is_valid) THEN list(content ORDER BY place) END AS contents,
           bool_or(duty IS NOT NULL AND content IS NULL) AS lacks_required,
           CASE WHEN bool_and(is_valid AND content IS NOT NULL) FILTER (duty = 'key')
                THEN list(if(kind = 'int', TRY_CAST(bare AS INT)::VARCHAR, content) ORDER BY place)
                         FILTER (duty = 'key') END AS record_key
    FROM csv_cells
    GROUP BY record_id
)
SELECT *, pieces IS NULL AS malformed, contents IS NOT NULL AS readable
FROM csv_data_records
LEFT JOIN judged USING (record_id)
