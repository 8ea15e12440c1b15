-- uses: order_stages
SELECT count(*) AS purchased,
       coalesce(sum(was_approved), 0)::BIGINT AS approved,
       coalesce(sum(was_shipped), 0)::BIGINT AS shipped,
       coalesce(sum(was_delivered), 0)::BIGINT AS delivered,
       coalesce(sum(was_canceled), 0)::BIGINT AS canceled,
       round((100 * avg(was_approved))::DECIMAL(38, 10), 2)::DOUBLE AS approve_rate_pct,
       round((100 * shipped / nullif(approved, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ship_rate_pct,
       round((100 * delivered / nullif(shipped, 0))::DECIMAL(38, 10), 2)::DOUBLE
           AS deliver_rate_pct,
       round((100 * avg(was_delivered))::DECIMAL(38, 10), 2)::DOUBLE AS overall_conversion_pct,
       round((100 * avg(was_canceled))::DECIMAL(38, 10), 2)::DOUBLE AS cancel_rate_pct
FROM order_stages
