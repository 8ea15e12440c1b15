-- uses: numbered_purchases
SELECT later.buyer AS customer_unique_id,
       later.order_id,
       later.bought_at AS order_purchase_timestamp,
       earlier.bought_at AS prev_order_ts,
       (epoch_us(later.bought_at) - epoch_us(earlier.bought_at)) / 86400e6 AS days_since_prev
FROM numbered_purchases AS later
JOIN numbered_purchases AS earlier ON earlier.buyer = later.buyer AND earlier.nth + 1 = later.nth
