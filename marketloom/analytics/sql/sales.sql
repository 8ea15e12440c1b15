-- The items that count as sold.
-- uses: item_lines, sold_orders
SELECT * FROM item_lines JOIN sold_orders USING (order_id)
