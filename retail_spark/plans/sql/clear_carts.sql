-- Saved lines (lowest id per pair) of users who never sent a clear command.
WITH s AS (SELECT user_id, product_id, arg_min(quantity, id) AS quantity FROM cart_items GROUP BY user_id, product_id)
SELECT user_id, product_id, quantity FROM s
WHERE NOT EXISTS (SELECT 1 FROM cart_events e WHERE e.action = 'clear' AND e.user_id = s.user_id)
