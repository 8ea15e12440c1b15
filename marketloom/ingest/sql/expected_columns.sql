-- Every declared column, once for each delivery.
-- uses: declared_columns
SELECT unnest((SELECT list(DISTINCT delivery) FROM csv_records)) AS delivery, *
FROM declared_columns
