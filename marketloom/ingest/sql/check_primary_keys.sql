-- uses: expected_columns, csv_verdicts
WITH rules AS (
    SELECT delivery, table_name, string_agg(column_name, ',' ORDER BY place) AS rule
    FROM expected_columns
    WHERE duty = 'key'
    GROUP BY ALL
),
repeated AS (
    SELECT delivery, table_name, record_key, count(*) - 1 AS surplus
    FROM csv_verdicts
    WHERE record_key IS NOT NULL
    GROUP BY ALL
    HAVING surplus > 0
)
SELECT delivery, table_name, rule, count(surplus) AS violations,
       coalesce(sum(surplus), 0)::BIGINT AS surplus_records
FROM rules
LEFT JOIN repeated USING (delivery, table_name)
GROUP BY ALL
