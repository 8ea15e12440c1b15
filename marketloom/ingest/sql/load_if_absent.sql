-- uses: load_dataset
WITH offers AS (
    SELECT unnest([1, 2]) AS round_no, delivery, outcome AS verdict,
           sum(row_count) FILTER (table_name = 'shop_orders') AS own_orders,
           sum(row_count) AS own_rows
    FROM load_dataset
    GROUP BY delivery, outcome
),
decided AS (
    SELECT *,
           if(verdict <> 'missing_files' AND max(own_orders) OVER earlier > 0, 'skipped', verdict)
               AS outcome
    FROM offers
    WINDOW earlier AS (ORDER BY round_no, delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT round_no, delivery, outcome,
       coalesce(last_value(if(outcome = 'loaded', own_orders, NULL) IGNORE NULLS) OVER so_far, 0)
           ::BIGINT AS order_rows,
       coalesce(last_value(if(outcome = 'loaded', own_rows, NULL) IGNORE NULLS) OVER so_far, 0)
           ::BIGINT AS total_rows
FROM decided
WINDOW so_far AS (ORDER BY round_no, delivery)
