-- uses: order_stages
WITH timed AS (
    SELECT *,
           [t FOR t IN [order_purchase_timestamp, order_approved_at, order_delivered_carrier_date,
                        order_delivered_customer_date] IF t IS NOT NULL] AS known_times
    FROM order_stages
),
judged AS (
    SELECT order_id, order_status,
           order_purchase_timestamp IS NULL AS undated,
           coalesce(order_status, '') NOT IN ('created', 'approved', 'processing', 'shipped',
                                              'delivered', 'canceled', 'unavailable')
               AS unknown_status,
           order_status = 'delivered' AND was_delivered = 0 AS delivered_without_time,
           order_status <> 'delivered' AND was_delivered = 1 AS arrived_under_other_status,
           was_shipped > was_approved OR was_delivered > was_shipped AS stage_skipped,
           known_times <> list_sort(known_times) AS stages_out_of_order
    FROM timed
)
SELECT order_id, order_status, issue
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (order_id, order_status)) INTO NAME issue VALUE applies)
WHERE applies
