-- uses: funnel
SELECT unnest([1, 2, 3, 4]) AS stage_order,
       unnest(['purchased', 'approved', 'shipped', 'delivered']) AS stage,
       unnest([purchased, approved, shipped, delivered]) AS orders
FROM funnel
