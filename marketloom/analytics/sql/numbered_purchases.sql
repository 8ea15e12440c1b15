-- Each buyer's dated purchases, numbered from 1.
-- uses: purchases
SELECT *, row_number() OVER (PARTITION BY buyer ORDER BY bought_at, order_id) AS nth
FROM purchases
WHERE bought_at IS NOT NULL
